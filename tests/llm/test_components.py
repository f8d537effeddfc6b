"""Connected components against union-find."""

import random

import pytest

from verdictflow.llm.components import connected_components


@pytest.mark.parametrize("kind", ["path", "star", "random", "empty"])
def test_components(spark, kind):
    draw = random.Random(2)
    edges = {
        "path": [(i, i + 1) for i in range(500)],
        "star": [(400, i) for i in range(800)],
        "random": [(draw.randrange(900), draw.randrange(900)) for _ in range(500)],
        "empty": [],
    }[kind]
    parent = list(range(901))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    df = spark.createDataFrame(edges, "a long, b long").repartition(9)
    found = {r.node: r.root for r in connected_components(df).collect()}
    assert found == {i: find(i) for i in range(901) if find(i) != i}
