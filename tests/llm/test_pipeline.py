import corpus_pipeline
from leaseflow.llm.batches import documents
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = source = documents(spark, small)
    sizes = [docs.agg(F.count("*"), F.sum(F.length("text"))).first()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == source.columns, name
        assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
        sizes.append(docs.agg(F.count("*"), F.sum(F.length("text"))).first())
    assert all(after[1] < before[1] for before, after in zip(sizes, sizes[1:]))
    assert sizes[1][0] < sizes[0][0] and sizes[3][0] < sizes[2][0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_rows(spark, data_root, small, docs):
    rows = docs([(1, None), (1, None), (2, ""), (None, "x"), (3, "y " * 50_000)]).withColumn("row", F.lit(1)).withColumn("length", F.lit(2))
    for name, stage in corpus_pipeline.STAGES:
        for table in (rows, rows.limit(0)):
            made = stage(spark, table, small)
            assert made.count() <= 31, name
            assert name == "packing" or made.columns == rows.columns
