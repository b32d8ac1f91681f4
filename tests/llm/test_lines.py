import hashlib
import re
from collections import defaultdict

from leaseflow.llm import lines
from pyspark.sql import functions as F


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def slow(rows, least=10, chars=1):
    found = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            found[key(line)].add(doc_id)
    common = {k for k, ids in found.items() if len(ids) >= least and len(k) >= chars}
    out = []
    for doc_id, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if key(x) not in common]
        out.append((doc_id, len(own), len(own) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


ROWS = [(i, f"Line {i}\n  SHARED É line\t\n\nlast {i % 3}\n") for i in range(12)] + [
    (20, None),
    (21, ""),
    (22, "shared É LINE"),
    (23, "shared é line"),
    (24, "rare\nrare\nrare\nrare\nrare\nrare\nrare\nrare\nrare\nrare"),
    (25, "\n\n shared É line\x0b\n"),
    (26, "x \nshared É line\n" * 2000),
    (None, "own line\nshared É line"),
]


def test_matches_plain_count(docs):
    for least, chars in ((10, 1), (3, 0), (3, 5)):
        got = lines.drop_common_lines(docs(ROWS), least, chars, counts=True).collect()
        assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got), key=str) == slow(ROWS, least, chars)


def test_repeats_and_clashing_columns(docs):
    rows = docs([(i, "same\nown") for i in range(9)] + [(1, "same\nown")] * 3)
    rows = rows.withColumn("digest", F.lit("d")).withColumn("low", F.lit(1)).withColumn("n_lines", F.lit("x"))
    assert lines.drop_common_lines(rows).schema == rows.schema
    got = lines.drop_common_lines(rows, counts=True)
    assert got.columns == ["doc_id", "text", "digest", "low", "n_lines", "n_dropped"]
    assert {r.text for r in got.collect()} == {"same\nown"} and got.count() == 12
    assert lines.drop_common_lines(docs([])).count() == 0


def test_texts_without_id_count_each(docs):
    rows = [(None, f"own {i}\nshared") for i in range(9)]
    assert {r.text for r in lines.drop_common_lines(docs(rows + rows)).collect()} == {t for _, t in rows}
    got = lines.drop_common_lines(docs([*rows, (None, "own 9\nshared")])).collect()
    assert sorted(r.text for r in got) == [f"own {i}" for i in range(10)]


def test_whole_table(spark, small):
    source = lines.documents(spark, small)
    want = {(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in slow([tuple(r) for r in source.select("doc_id", "text").collect()])}
    got = {tuple(r) for r in lines.common_lines(spark, small).collect()}
    assert got == want and any(r[2] for r in got)
