"""Nearest neighbours and hard negatives against brute force, odd vectors included."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import negatives, neighbours, vectors


def table(spark, rows):
    """(vec_id, embedding, label) with further columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns({c: F.lit("own") for c in ("id", "vector", "leaf", "query", "rank", "score", "bound")}).repartition(3)


def odd_rows():
    """Made-up vectors: clusters, copies, ties, zeros, nulls, other lengths and huge components."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + random.normal(size=8) * 0.4).tolist(), i % 4) for i in range(300)]
    rows += [(300 + i, rows[50][1], i % 2) for i in range(40)]
    rows += [(400, None, 1), (401, [], 1), (402, [0.0] * 8, 1), (403, [float("nan")] * 8, 1), (404, [None] * 8, 1), (405, [float("inf")] * 8, 1)]
    rows += [(450, rows[0][1], None), (None, rows[0][1], 1)]
    rows += [(500 + i, [float(i), 1.0, -2.0], i % 2) for i in range(12)]
    return rows


def usable(row):
    return row[0] is not None and row[1] and all(x is not None and math.isfinite(x) for x in row[1])


def test_all_leaves_give_the_exact_neighbours(spark):
    rows = [r for r in odd_rows() if usable(r) and any(r[1])]
    got = {}
    df = table(spark, odd_rows())
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0"), recall=1.0, sample=150).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    queries = [r for r in rows if r[0] % 50 == 0]
    assert sorted(got) == sorted(r[0] for r in queries)
    for key, vector, _ in queries:
        def cosine(other):
            return math.fsum(a * b for a, b in zip(vector, other)) / math.hypot(*vector) / math.hypot(*other)
        best = sorted((-round(cosine(v), 12), i) for i, v, _ in rows if i != key and len(v) == len(vector))[:5]
        found = sorted(got[key])
        assert [i for _, i, _ in found] == [i for _, i in best]
        assert [s for *_, s in found] == pytest.approx([-s for s, _ in best], abs=1e-11)


def test_recall_over_a_given_table(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    rows = df.collect()
    ids, matrix = np.array([r.vec_id for r in rows]), neighbours.units(np.array([r.embedding for r in rows], float))
    found = {(r.query_id, r.vec_id) for r in neighbours.similar_vectors(df).collect()}
    hits = total = 0
    for q in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[q]
        scores[q] = -2
        hits += sum((ids[q], i) in found for i in ids[np.argsort(-scores)[:5]])
        total += 5
    assert hits >= 0.9 * total and len(found) == total


def test_tree_files_every_vector_and_visits_each_leaf_once():
    points = neighbours.units(np.random.default_rng(1).normal(size=(2000, 5)))
    tree = neighbours.Tree(points[:1000], leaf_size=20)
    order = tree.visits(points[:50], 10**6)
    assert order.shape[1] == tree.leaves and all(len(set(row)) == tree.leaves for row in order.tolist())
    assert set(tree.leaf(points).tolist()) <= set(order[0].tolist())
    assert neighbours.Tree(points[:1].repeat(500, axis=0)).leaves == 1


def mined(rows, anchors):
    whole = {}
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if usable((i, v)) and label is not None]
    for key, vector, label in (r for r in rows if r[0] % anchors == 0):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, kind) for i, v, kind in rows if len(v) == len(vector))
        for positive, i, _ in [s for s in scored if s[2] == label and s[1] != key][:5]:
            near = [s for s in scored if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive][:5]
            whole[key, i] = [(j, -positive, -s) for s, j, _ in near]
    return {k: v for k, v in whole.items() if v}


@pytest.mark.parametrize("factor", [1.0, 3e4, 1e6])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, factor):
    """Also with components that no longer fit two to a double, or not even one."""
    monkeypatch.setattr(vectors, "PASS_COMPONENTS", 40)
    rows = [(i, v and [x and x * factor for x in v], label) for i, v, label in odd_rows()]
    df, got = table(spark, rows), {}
    for r in sorted(negatives.hard_negatives(df, df.where("vec_id % 60 = 0")).collect(), key=lambda r: r.rank):
        got.setdefault((r.anchor_id, r.positive_id), []).append((r.negative_id, r.positive_score, r.negative_score))
    assert got == mined(rows, 60)


def test_packed_products_are_exact():
    random = np.random.default_rng(9)
    for size in (0, 1, 100, 10**6, 10**9, 10**12):
        a, b = random.integers(-size, size + 1, (7, 20)), random.integers(-size, size + 1, (13, 20))
        want = a.astype(object) @ b.astype(object).T
        assert negatives.products(a.astype(float), b.astype(float)).tolist() == want.tolist()


def test_empty_tables_give_no_rows(spark):
    df = table(spark, odd_rows())
    assert neighbours.nearest_neighbours(df, df.limit(0)).count() == 0 == neighbours.nearest_neighbours(df.limit(0), df).count()
    assert negatives.hard_negatives(df, df.limit(0)).count() == 0 == negatives.hard_negatives(df.limit(0), df).count()
