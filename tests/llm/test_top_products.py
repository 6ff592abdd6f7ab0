"""Largest inner products against all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm.cover_tree import cover_tree
from wordloom.llm.top_products import top_products

SCHEMA = "vec_id long, embedding array<double>, label int, cell int"


def frame(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, [float(x) for x in v], 1, 2) for i, v in enumerate(vectors)], SCHEMA)


def all_pairs(vectors, every, k):
    whole = [[int(np.floor(1024 * x)) for x in v] for v in vectors]
    for i in range(0, len(vectors), every):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], w)), j) for j, w in enumerate(whole) if j != i)
        yield from [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]


@pytest.fixture(scope="module")
def clustered():
    """Tight clusters, a third of all rows equal, one huge vector and one of zeros."""
    rng = np.random.default_rng(5)
    v = rng.normal(size=(12, 8))[rng.integers(0, 12, 900)] + 0.01 * rng.normal(size=(900, 8))
    v[300:600] = v[300]
    v[7], v[8] = v[7] * 1e5, 0
    return v


@pytest.mark.parametrize("block_rows", [40, 16_384])
def test_same_as_all_pairs(spark, clustered, block_rows):
    found = top_products(frame(spark, clustered).repartition(5), F.col("vec_id") % 30 == 0, k=7, block_rows=block_rows).collect()
    assert sorted(map(tuple, found)) == list(all_pairs(clustered, 30, 7))


def test_rows_that_take_no_part(spark):
    odd = [(10, None), (11, [1.0, None]), (12, [float("nan"), 1.0]), (13, [1.0, float("inf")]), (None, [1.0, 1.0]), (14, [1.0]), (15, [1e300, 1.0])]
    rows = frame(spark, [(1, 0), (0, 1), (1, 1)]).union(spark.createDataFrame([(i, v, 0, 0) for i, v in odd], SCHEMA))
    rows = rows.union(rows)
    found = top_products(rows, F.col("vec_id") % 2 == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 1 << 20), (0, 2, 1, 0), (2, 1, 0, 1 << 20), (2, 2, 1, 1 << 20)]
    assert top_products(rows.where("false"), F.lit(True)).collect() == []
    assert top_products(rows.where("vec_id = 1"), F.lit(True)).collect() == []


def test_children_halve_the_radius_and_cover_all_points(clustered):
    todo = [cover_tree(clustered)]
    assert todo[0].children
    while todo:
        node = todo.pop()
        away = np.linalg.norm(clustered[node.points] - node.centre, axis=1)
        assert away.max() <= node.radius + 1e-9
        if node.children:
            assert sorted(np.concatenate([c.points for c in node.children])) == sorted(node.points)
            assert all(c.radius <= node.radius / 2 + 1e-9 for c in node.children)
            todo += node.children
