"""Continuous signature registry.

Signature writes and revocation requests stream in; each micro-batch is
appended to the job's event log and applied to the registry, which is
written as a new snapshot per batch (``registry/v=<batch id>``).  Only the
signatures a batch can affect are recomputed: those it writes, those its
revocations name, and those whose URL its revocations name.  The
recomputation runs the batch operators over the log rows of those
signatures, so the result never depends on arrival order.  Re-running a
batch after a restart rewrites the same log folder and snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.operators import attestation as A
from verdictflow.streaming.common import run_folder, run_to_end, table_stream, versions

REGISTRY_COLUMNS = ["signature_id", "content_url", "is_valid", "invalidated_by", "invalidated_reason"]


def apply_batch(spark: SparkSession, run_dir: str, writes: DataFrame, invalidations: DataFrame, batch_id: int) -> None:
    """Append one micro-batch to the log and write registry snapshot ``v=batch_id``."""
    w_log, i_log = f"{run_dir}/log/writes", f"{run_dir}/log/invalidations"
    writes.write.mode("overwrite").parquet(f"{w_log}/batch={batch_id}")
    invalidations.write.mode("overwrite").parquet(f"{i_log}/batch={batch_id}")
    all_writes = A.validate_attestations(spark.read.parquet(w_log).where(F.col("batch") <= batch_id).drop("batch"))
    all_writes = all_writes.where(F.col("error").isNull()).drop("error")
    all_invs = A.validate_invalidations(spark.read.parquet(i_log).where(F.col("batch") <= batch_id).drop("batch"))
    all_invs = all_invs.where(F.col("error").isNull()).drop("error")

    new_w = A.validate_attestations(writes).where(F.col("error").isNull())
    new_i = A.validate_invalidations(invalidations).where(F.col("error").isNull())
    touched_urls = new_i.select(F.col("content_url").alias("url")).where(F.col("url").isNotNull())
    by_url = all_writes.join(touched_urls, all_writes.content_url == touched_urls.url, "left_semi").select("signature_id")
    affected = (
        new_w.select("signature_id")
        .unionByName(new_i.select("signature_id").where(F.col("signature_id").isNotNull()))
        .unionByName(by_url)
        .distinct()
    )
    w = all_writes.join(affected, "signature_id", "left_semi")
    urls = w.select(F.col("content_url").alias("url")).distinct()
    inv = all_invs.join(affected.withColumnRenamed("signature_id", "sid"), F.col("signature_id") == F.col("sid"), "left_semi").unionByName(
        all_invs.join(urls, all_invs.content_url == urls.url, "left_semi")
    ).distinct()
    fresh = A.attestation_registry(w, inv).select(*REGISTRY_COLUMNS)

    root = f"{run_dir}/registry"
    older = [v for v in versions(spark, root) if v < batch_id]
    if older:
        prev = spark.read.parquet(f"{root}/v={older[-1]}").join(affected, "signature_id", "left_anti")
        snapshot = prev.unionByName(fresh)
    else:
        snapshot = fresh
    snapshot.write.mode("overwrite").parquet(f"{root}/v={batch_id}")


def run(spark: SparkSession, folder: str, run_dir: str | None = None, max_files: int | None = None) -> str:
    """Run the registry stream to the end of input; return the latest snapshot path."""
    run_dir = run_dir or run_folder(spark, "attestations")
    writes = table_stream(spark, folder, "attestation_writes", max_files).withColumn("kind", F.lit("write"))
    invs = table_stream(spark, folder, "invalidations", max_files).withColumn("kind", F.lit("invalidation"))
    cols = ["signature_id", "verification_id", "user_id", "content_url", "signature_hash", "invalidated_by", "reason", "ts", "seq", "kind"]
    events = writes.unionByName(invs, allowMissingColumns=True).select(*cols)
    write_cols = ["signature_id", "verification_id", "user_id", "content_url", "signature_hash", "ts", "seq"]
    inv_cols = ["signature_id", "content_url", "invalidated_by", "reason", "ts", "seq"]

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        apply_batch(
            spark, run_dir,
            batch.where(F.col("kind") == "write").select(*write_cols),
            batch.where(F.col("kind") == "invalidation").select(*inv_cols),
            batch_id,
        )
        batch.unpersist()

    run_to_end(events.writeStream.foreachBatch(each).option("checkpointLocation", f"{run_dir}/checkpoint"))
    latest = versions(spark, f"{run_dir}/registry")
    return f"{run_dir}/registry/v={latest[-1]}"


def stream_attestations(spark: SparkSession, folder: str) -> DataFrame:
    """The registry after the whole stream, read from its latest snapshot."""
    return spark.read.parquet(run(spark, folder)).select(*REGISTRY_COLUMNS)
