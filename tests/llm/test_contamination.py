import hashlib
import random
import re

from leaseflow.llm import contamination
from leaseflow.llm.batches import documents
from pyspark.sql import functions as F


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow(rows, items, window=10):
    windows = {}
    for name, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            windows.setdefault(tuple(own[i : i + window]), set()).add(str(name))
    sizes = {len(w) for w in windows}
    out = {}
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if names := windows.get(tuple(own[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= names
        out[doc_id] = (len(own), len(hit), sorted(found))
    return out


def covered(row):
    return sum(s.stop - s.start for s in row.spans)


def test_matches_window_search(spark, docs):
    rng = random.Random(4)
    for trial in range(3):
        def text(n):
            return " ".join(rng.choice(["a", "B", "é", "a-b", "c9", "d!", "_e"]) for _ in range(n))

        items = [(i, text(rng.choice([1, 3, 12, 25] if trial else [4, 6, 9, 20]))) for i in range(12)]
        items += [(50, None), (51, "?!"), (52, items[0][1]), (None, text(14))]
        rows = [(i, text(rng.choice([0, 2, 30, 90]))) for i in range(40)] + [(90, None), (91, items[3][1].upper())]
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        want = slow(rows, [("" if n is None else n, t) for n, t in items], 4 + 2 * trial)
        for block in (10, 1_000_000):
            got = contamination.overlaps(docs(rows), benchmark, 4 + 2 * trial, block).collect()
            assert {r.doc_id: (r.n_words, covered(r), r["items"]) for r in got} == want


def test_passages_are_cut(spark, docs):
    passage = "one Two three, four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    clean = "A clean text: one two three four five six seven eight nine and no more."
    rows = docs([(1, clean), (2, f"É {'w ' * 20}({passage.upper()})! end"), (3, passage), (4, None), (1, clean), (5, "")])
    rows = rows.withColumn("spans", F.lit(1)).withColumn("digest", F.lit("x"))
    got = contamination.decontaminate(rows, benchmark)
    assert got.columns == rows.columns
    found = sorted((r.doc_id, r.text) for r in got.collect() if r.text is not None)
    assert found == [(1, clean), (1, clean), (2, f"É {'w ' * 20}()! end"), (5, "")] and got.count() == 5


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [covered(r) for r in contamination.overlaps(docs([(1, "a b")]), none).collect()] == [0]
    assert contamination.overlaps(docs([]), none).count() == 0


def test_repeated_rows_are_repeated(spark, docs, tmp_path):
    docs([(1, "a b"), (1, "a b"), (1, "c"), (None, None), (None, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, "a b")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = contamination.benchmark_overlap(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit) for r in got) == [("1", 1, 0), ("1", 2, 2), ("1", 2, 2), ("None", 0, 0), ("None", 0, 0)]


def test_whole_table(spark, small):
    rows = [tuple(r) for r in documents(spark, small).select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    want = {
        (i, n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0)
        for i, (n, hit, names) in slow(rows, items).items()
    }
    got = {tuple(r) for r in contamination.benchmark_overlap(spark, small).collect()}
    assert got == want and any(r[-1] for r in got)
