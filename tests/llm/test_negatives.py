import random

import pytest
from leaseflow.llm import blocks, negatives


def slow(rows, anchors):
    def score(a, b):
        return sum(int(x) * int(y) for x, y in zip(a[2], b[2]))

    rows, out = {(i, x, tuple(v)) for i, x, v in rows if x is not None}, []
    for a in {(i, x, tuple(v)) for i, x, v in anchors if x is not None}:
        ranked = sorted((-score(a, b), b[0], b[1]) for b in rows if b[0] != a[0] and len(b[2]) == len(a[2]))
        for p, positive, _ in [r for r in ranked if r[2] == a[1]][:5]:
            fits = [(n, i) for n, i, label in ranked if label != a[1] and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(a[0], positive, k, i, -p, -n) for k, (n, i) in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, span", [(40, 3), (8192, 60)])
def test_matches_a_search_of_all_pairs(spark, monkeypatch, shard, span):
    monkeypatch.setattr(blocks, "SHARD_ROWS", shard)
    rng = random.Random(shard)
    rows = [(k, rng.choice([0, 1, 2, None]), [float(rng.randint(-1, span)) for _ in range(4)]) for k in range(400)]
    rows += [(500, 1, [2.0, 3.0]), (510, 2, [2.0, 3.0]), (520, 1, [1.0, 3.0]), (530, 1, []), (540, 2, []), (550, 1, [])]
    rows += [(600 + k, 1, [2.0, 2.0, 1.0, 0.0]) for k in range(90)] + [rows[10], rows[10], (10, 2, [1.0, 2.0, 2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").repartition(3)
    got = negatives.hard_negatives(table, table.where("vec_id % 10 = 0")).collect()
    want = slow(rows, [r for r in rows if r[0] % 10 == 0])
    assert len(want) > 100 and sorted(map(tuple, got)) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    one = spark.createDataFrame([(1, 1, [1.0])], none.schema)
    assert negatives.hard_negatives(none, none).collect() == []
    assert negatives.hard_negatives(one, one).collect() == []
