import numpy as np
import pytest
from leaseflow.llm import quality
from pyspark.sql import functions as F


def test_linear_time_score_equals_sum_over_pairs():
    rng = np.random.default_rng(3)
    model = quality.FactorisationMachine(0.25, rng.normal(size=quality.SLOTS), rng.normal(size=(quality.SLOTS, 3)))
    slots, values = np.array([5, 9, 70, 900]), np.array([0.5, 1.0, -2.0, 0.1])
    v = model.vectors[slots]
    pairs = sum(v[i] @ v[j] * values[i] * values[j] for i in range(4) for j in range(i))
    assert model.logit(slots, values) == pytest.approx(0.25 + model.weights[slots] @ values + pairs)


def test_learns_an_interaction():
    """Neither feature alone tells the label; only both together do."""
    samples = [(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)] * 50
    labels = np.array([a == b for a in (0, 1) for b in (0, 1)] * 50, float)
    model = quality.fit(samples, labels, epochs=60, seed=2)
    assert all((model.logit(*s) > 0) == bool(y) for s, y in zip(samples[:4], labels))


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.quality_scores(spark, folder).where("held_out").join(truth, "doc_id").collect()
    bad = [r for r in rows if r.quality == 0]
    good = [r for r in rows if r.quality == 1]
    caught, lost = sum(r.predicted == 0 for r in bad) / len(bad), sum(r.predicted == 0 for r in good) / len(good)
    print("held out", len(good), len(bad), caught, lost)
    assert caught > 0.85 and lost < 0.02


def test_odd_rows(spark, docs):
    rows = docs([(1, None), (2, ""), (3, "A b"), (3, "A b"), (None, "x" * 200_000)]).withColumn("quality", F.lit("q"))
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 7), (None, 0), (99, 0)], "doc_id long, quality int")
    got = quality.score(rows, labels).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert quality.good_documents(rows, labels).schema == rows.schema
    none = quality.score(rows, labels.limit(0)).collect()
    assert {r.score for r in none} == {0.5}
    assert quality.score(docs([]), labels).count() == 0


def test_repeated_documents_give_one_sample_each(spark, docs, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality, "fit", lambda samples, labels: sizes.append((len(samples), len(labels))))
    ids = [r.id for r in spark.range(20).where(~quality.held_out(F.col("id"))).collect()]
    rows = docs([(i, f"text {i}") for i in ids] + [(ids[0], "text again")] * 30 + [(ids[0], None)])
    quality.learn(rows, spark.createDataFrame([(i, i % 2) for i in ids], "doc_id long, quality int"), max_samples=len(ids))
    assert sizes == [(len(ids), len(ids))]
