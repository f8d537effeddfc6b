"""K-means clusters against comparing every vector with every centroid."""

import hashlib
import math
import random

import numpy as np
import pytest

from verdictflow.llm.clusters import assign, cluster_embeddings, cluster_vectors, exact_type


def plain_clusters(rows, clusters, rounds, size=64):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    vectors = np.array([v for _, v in kept], np.int64).reshape(-1, size)
    points = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]
    for step in range(rounds + 1):
        distances = np.array([((vectors - p) ** 2).sum(1) for p in np.array(points, np.int64)]).T.reshape(len(vectors), -1)
        found = distances.argmin(1) if len(vectors) else []
        if step < rounds:
            points = [[int(x) for x in vectors[found == i].sum(0) // (found == i).sum()] if (found == i).any() else p for i, p in enumerate(points)]
    best = distances.min(1) if len(vectors) else []
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    return sorted((i, c, d, best[found == c].sum(), best.sum(), digests[c]) for (i, _), c, d in zip(kept, found, best, strict=True))


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(map(tuple, cluster_embeddings(spark, folder).collect())) == plain_clusters(rows, 40, 5)


def test_odd_vectors(spark):
    draw = random.Random(1)
    rows = [(i, [draw.choice([0.0, 0.5, -0.25]) for _ in range(3)]) for i in range(50)]  # many ties and copies
    rows += [(90, None), (91, []), (92, [1.0, None, 1.0]), (93, [math.nan, 1.0, 1.0]), (94, [math.inf, 0.0, 0.0]), (95, [1.0] * 4), (96, [900000.0, -900000.0, 0.1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as cluster", "2 as vector", "3 as key").repartition(4)
    for clusters in (1, 7, 100):
        found = cluster_vectors(table, size=3, clusters=clusters, rounds=3)
        assert sorted(map(tuple, found.collect())) == plain_clusters(rows, clusters, 3, 3)
    assert cluster_vectors(table.limit(0), size=3).count() == 0


@pytest.mark.parametrize("largest", [3, 1000, 1 << 27])
def test_search_finds_the_first_of_the_nearest(largest):
    draw = np.random.default_rng(4)
    vectors, points = draw.integers(-largest, largest + 1, (500, 4)), draw.integers(-largest, largest + 1, (60, 4))
    points[30:] = points[:30]
    distances = ((vectors[:, None].astype(object) - points[None]) ** 2).sum(2).astype(np.int64)
    found, distance = assign(vectors, points.tolist())
    assert found.tolist() == distances.argmin(1).tolist()
    assert distance.tolist() == distances.min(1).tolist()


def test_exact_types():
    assert [exact_type(n, 64) for n in (100, 5000, 1 << 30)] == [np.float32, np.float64, object]
