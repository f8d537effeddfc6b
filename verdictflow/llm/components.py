"""Connected components of a graph that no single task can hold.

Edges are rewritten in alternation until every node points at the smallest
node of its component (the large-star and small-star operations).  Their
number never grows, minima are pre-aggregated, and each round is written to
shared storage, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.storage import Scratch


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node of each node's component, for nodes 0 to n-1 and edges a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a batch by a star for each of its components."""
    for batch in batches:
        if batch.num_rows:
            a, b = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
            root = local_roots(len(nodes), ends[: len(a)], ends[len(a) :])
            moved = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["node", "root"])


def _towards_minimum(edges: DataFrame, both: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself."""
    around = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root"))) if both else edges
    least = around.groupBy("node").agg(F.min("root").alias("least"))
    least = least.select(F.col("node").alias("centre"), F.least("node", "least").alias("least"))
    linked = around.join(least, F.col("node") == F.col("centre"))
    if both:  # larger neighbours move to the minimum, smaller ones do so from their own side
        moved = linked.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = linked.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select(F.col("centre").alias("node"), F.col("least").alias("root"))
        )
    return moved.where("node != root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node that has a link, with the smallest node of its component (``node``, ``root``).

    ``edges`` has two long columns; direction, repeats and loops don't matter.
    The smallest node of a component is not returned.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root")
    spark = edges.sparkSession
    scratch = Scratch(spark)
    current = scratch.keep(edges.mapInArrow(_shorten, "node long, root long").distinct())
    state = None
    while True:
        following = Scratch(spark)
        large = following.keep(_towards_minimum(current, both=True))
        new = following.keep(_towards_minimum(large, both=False))
        found = new.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("node", "root") % 1000003)).first()
        scratch.close()
        current, scratch = new, following
        if found == state:
            return current
        state = found
