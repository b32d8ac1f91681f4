import hashlib
import random

import pytest
from leaseflow.llm import repeats


def slow(rows, length):
    """Marks the bytes of every string that starts in two places."""
    bodies = [(text or "").encode() for _, text in rows]
    places = {}
    for k, body in enumerate(bodies):
        for p in range(len(body) - length + 1):
            places.setdefault(body[p : p + length], []).append((k, p))
    gone = [bytearray(len(body) + 1) for body in bodies]
    for found in places.values():
        if len(found) > 1:
            for k, p in found:
                gone[k][p : p + length] = b"\1" * length
    out = []
    for (doc_id, _), body, marks in zip(rows, bodies, gone):
        kept = bytes(b for b, mark in zip(body, marks) if not mark)
        spans = sum(1 for a, b in zip(b"\0" + marks, marks) if b and not a)
        out.append((doc_id, len(body), len(body) - len(kept), spans, kept))
    return out


def found(spark, docs, rows, length):
    return sorted((tuple(r) for r in repeats.drop_repeats(docs(rows), length).collect()), key=str)


def words(rng, count):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(count))


@pytest.mark.parametrize("chunk", [1500, 1 << 17])
def test_matches_a_search_of_all_strings(spark, docs, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    rng = random.Random(7)
    passages = [words(rng, n) for n in (90, 140, 300, 700)]
    rows = [(None, None), (1, ""), (2, "short"), (3, "a" * 1500), (4, "ab " * 300), (4, "ab " * 300)]
    for k in range(10, 60):
        parts = [words(rng, rng.randint(0, 80)) for _ in range(4)]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 200)
            parts.insert(rng.randint(0, 4), passage[cut : cut + rng.choice([380, 400, 401, 450, 2000])])
        rows.append((k, " ".join(parts)))
    rows += [(70, rows[12][1]), (71, rows[12][1] + "!"), (72, "x" + passages[3]), (73, passages[3] * 2)]
    assert found(spark, docs, rows, 400) == sorted(slow(rows, 400), key=str)


def test_strings_of_exactly_the_length(spark, docs):
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdefgh", k=400))
    rows = [(1, f"1{passage}1"), (2, f"2{passage}2"), (3, f"3{passage[:-1]}3")]
    assert [r[2] for r in found(spark, docs, rows, 400)] == [400, 400, 0]


def test_empty_table(spark, docs):
    assert found(spark, docs, [], 400) == []


def test_whole_table(spark, small, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    want = {(i, n, gone, spans, hashlib.sha256(kept).hexdigest()) for i, n, gone, spans, kept in slow(rows, 400)}
    assert {tuple(r) for r in repeats.without_repeats(spark, f"{data_root}/sf0.001").collect()} == want
