"""Mix sources to target weights with weighted sampling without replacement.

Every source gets a target number of words.  A source smaller than its target
is repeated in complete epochs; what then remains is filled by
Efraimidis-Spirakis sampling: each document draws an exponential key divided
by its quality weight, and documents enter by ascending key until the budget
is full.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.functions.ranges import running_sum
from verdictflow.functions.storage import materialize
from verdictflow.llm.batches import with_text_batches

#: ASCII characters that aren't letters: digits, punctuation, white space and controls.
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
BLANKS = b" \t\n\x0b\x0c\r"


def measure(texts: pa.Array) -> pa.Array:
    """For each text its number of words and its quality weight.

    Words are separated by ASCII white space.  The weight is the share of
    letters among all characters but white space, at least 0.01.
    """
    words, weights = [], []
    for text in texts:
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        words.append(len(data.split()))
        weights.append(max(0.01, len(data.translate(None, NO_LETTERS)) / max(1, len(data.translate(None, BLANKS)))))
    return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(weights, pa.float64())], ["size", "weight"])


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Share the words of all sources out again by weight.

    ``sources`` has ``source`` and ``source_size``.  The sources in code-point
    order, null last, take the weights in turn.  A target ends at ``most``
    times the source's size, and the others share the excess by weight.  That
    makes each target ``min(most * size, level * weight)``: sources are filled
    by ascending ``size / weight``, and the level is the first that the rest
    doesn't exhaust.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    rows = sources.withColumn("weight", F.element_at(turn, (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int")))
    rows = rows.withColumn("full", F.col("source_size") * F.lit(most))
    by_ratio = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = rows.withColumn("level", level)
    open_level = F.max(F.when(F.col("full") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("full", F.coalesce(open_level, F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def measured_rows(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    """``key``, ``source``, ``size`` and ``draw`` of every row, and the whole row as ``row``.

    ``draw`` is exponential, divided by the row's quality weight.  It depends on
    the document only, so reruns agree.
    """
    measured = F.arrow_udf(measure, "size long, weight double")
    rows = with_text_batches(docs).select(
        F.col(key).alias("key"), F.col(source).alias("source"), measured(F.col(text)).alias("m"), F.struct("*").alias("row")
    )
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "key", "m.size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return rows.withColumn("draw", -F.log(uniform) / F.col("m.weight")).withColumn("size", F.col("m.size")).drop("m")


def decide_entries(rows: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Decide which documents enter once more after the complete ``epochs`` of their source.

    A document is taken whole or not at all.  Documents enter by ascending
    ``draw`` while they fit into what complete epochs leave (``fits``); the
    first that doesn't fit is skipped, and of it and the later ones that
    document ``closes`` the source whose size is nearest to the gap, if that
    brings the total nearer to the target.  Null texts have size 0 and enter
    with the complete epochs only.  ``source_size`` and ``target`` are those of
    the row's source.
    """
    rows = materialize(rows.drop("row").withColumn("unique", F.monotonically_increasing_id()))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, most)
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
    plan = plan.withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
    plan = materialize(plan.withColumnRenamed("source", "s"))

    summed = materialize(running_sum(rows.withColumn("named", F.struct(F.col("source").isNull().alias("n"), F.coalesce("source", F.lit("")).alias("s"))),
                                     ["named"], ["draw", "unique"], "size", "through").drop("named"))
    placed = summed.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    enters = F.col("through") <= F.col("budget")
    filled = placed.groupBy("source").agg(F.coalesce(F.sum(F.when(enters, F.col("size"))), F.lit(0)).alias("filled"))
    gaps = filled.join(plan, F.col("source").eqNullSafe(F.col("s"))).select("s", "epochs", "source_size", "target", "budget", (F.col("budget") - F.col("filled")).alias("gap"))
    gaps = materialize(gaps)
    later = summed.join(gaps, F.col("source").eqNullSafe(F.col("s"))).where((F.col("through") > F.col("budget")) & (F.abs(F.col("size") - F.col("gap")) < F.col("gap")))
    closing = later.groupBy("s").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "draw", "unique")).alias("c"))
    closing = closing.select(F.col("s").alias("cs"), F.col("c.unique").alias("closes"))
    decided = materialize(gaps.join(closing, F.col("s").eqNullSafe(F.col("cs")), "left").drop("cs", "gap"))
    final = summed.join(decided, F.col("source").eqNullSafe(F.col("s")))
    closes = F.coalesce(F.col("unique") == F.col("closes"), F.lit(False))
    return final.select("key", "source", "size", "draw", "source_size", "target", "epochs",
                        ((F.col("size") > 0) & enters).alias("fits"), closes.alias("closes"))


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17,
) -> DataFrame:
    """Decide how often each document enters the mix, as `decide_entries` says.

    Returns one row per row of ``docs``: the key, ``source``, ``size`` (words),
    ``source_size``, ``target`` of its source and ``times``.
    """
    decided = decide_entries(measured_rows(docs, key, text, source, seed), weights, most)
    times = (F.col("epochs") + (F.col("fits") | F.col("closes")).cast("long")).cast("long")
    return decided.select(F.col("key").alias(key), "source", "size", "source_size", "target", times.alias("times"))


def apply_mix(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17,
) -> DataFrame:
    """The rows of ``docs``, each as often as `mix_sources` takes it.

    The decision comes down to two draws for each source: the last that enters
    in order, and that of the document which closes the gap.  Texts are
    therefore measured again and compared with these, and never shuffled.  Rows
    of a source that share key and size have one draw and are taken equally often.
    """
    rows = measured_rows(docs, key, text, source, seed)
    cuts = decide_entries(rows, weights, most).groupBy(F.col("source").alias("s")).agg(
        F.first("epochs").alias("epochs"),
        F.max(F.when(F.col("fits"), F.col("draw"))).alias("last"),
        F.max(F.when(F.col("closes"), F.col("draw"))).alias("closing"),
    )
    placed = rows.join(materialize(cuts), F.col("source").eqNullSafe(F.col("s")))
    more = (F.col("size") > 0) & (F.coalesce(F.col("draw") <= F.col("last"), F.lit(False)) | F.coalesce(F.col("draw") == F.col("closing"), F.lit(False)))
    times = (F.col("epochs") + more.cast("long")).cast("long")
    taken = placed.select("row", times.alias("times")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents and report the words taken from each."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
