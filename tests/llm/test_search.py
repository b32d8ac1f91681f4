import math
import random

import pytest
from leaseflow.llm import blocks, search


def slow(rows, query_ids, k=5):
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(256 * x) for x in v]
    out = set()
    for q in query_ids & whole.keys():
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block", [7, 1000])
def test_matches_full_scan(spark, monkeypatch, block):
    monkeypatch.setattr(search, "LEAF_ROWS", 4)
    monkeypatch.setattr(search, "SHARD_ROWS", 50)
    monkeypatch.setattr(blocks, "SHARD_ROWS", 50)
    rng = random.Random(block)
    rows = [(i, [rng.choice([-1.0, 0.5, 0.25, 0.0]) * (i % 7) for _ in range(6)]) for i in range(400)]
    rows += [(400, None), (450, [1.0, None]), (500, [float("nan")] * 6), (550, [float("inf")] * 6), (600, [1.0, 2.0]), (650, []), (700, [])]
    rows += [(603, [3.0, 0.1]), (None, [1.0] * 6), (50, rows[50][1]), (50, rows[50][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    vectors = search.whole_vectors(table)
    got = search.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5, block).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == slow(rows, {i for i in range(0, 701, 50)})


def test_vectors_that_share_an_id_all_take_part(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 3.0]), (1, [0.0, 3.0]), (2, [2.0, 5.0]), (3, [4.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(3)
    got = search.top_products(vectors, vectors.where("vec_id < 3"), 2).collect()
    want = [(1, 1, 2, 15), (1, 1, 3, 4), (1, 2, 2, 2), (1, 2, 3, 3), (2, 1, 1, 15), (2, 2, 3, 13)]
    assert sorted(map(tuple, got)) == want


def test_empty_table(spark):
    none = search.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert search.top_products(none, none).collect() == []


def test_whole_table(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = {tuple(r) for r in search.nearest_embeddings(spark, small).collect()}
    assert got == slow(rows, {i for i, _ in rows if i % 50 == 0})
