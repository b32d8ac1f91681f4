import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from leaseflow.llm import likelihood as lk
from leaseflow.llm.encoding import tokenizer_file
from pyspark.sql import functions as F


def cuts(text, size):
    if not text:
        yield []
    for n in range(1, min(size, len(text)) + 1):
        for rest in cuts(text[n:], size):
            yield [text[:n], *rest]


def small_vocabulary():
    texts = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "▁ab", "é"]
    return lk.Subwords(texts, np.log(np.random.default_rng(1).dirichlet(np.ones(len(texts) + 2))))


WORDS = ["a", "ab", "abab", "bbbbb", "xé", "abaababa", "\U0001f600b", "ababababx"]


def test_sum_over_all_cuts():
    model = small_vocabulary()
    logs = dict(zip(model.texts, model.logs))
    uses, want = Counter(), []
    for times, word in enumerate(WORDS, 1):
        paths = []
        for cut in cuts("▁" + word, 3):
            keys = [x if x in logs else "?" if len(x) == 1 else None for x in cut]
            if None not in keys:
                paths.append((math.exp(sum(logs.get(k, model.logs[-1]) for k in keys)), keys))
        total = sum(p for p, _ in paths)
        want.append(math.log(total))
        for p, keys in paths:
            for k in keys:
                uses[k] += times * p / total
    assert model.word_logs(WORDS) == pytest.approx(want)
    assert model.word_logs(WORDS * 9) == pytest.approx(want * 9)
    found = model.expected(WORDS * 3, np.tile(np.arange(1, len(WORDS) + 1), 3))
    assert found[:-2] == pytest.approx([3 * uses[x] for x in model.texts]) and found[-1] == pytest.approx(3 * uses["?"])


def test_words_of_a_slice():
    texts = pa.array(["Aé b"] * 5 + [None, "", " C\x0bd\x1cÉ "] * 3)
    found = lk.words_of(texts.slice(4, 5)).to_pylist()
    assert [[w for w in own if w] for own in found] == [["aé", "b"], [], [], ["c", "d\x1cÉ"], []]


def slow_base(rows):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows}
    out = {i: crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, own in tokens.items() if not out[i] for w in own)
    total, distinct = sum(counts.values()), len(counts)
    return {
        i: (out[i], len(own), sum(counts[w] > 0 for w in own), total, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        for i, own in tokens.items()
    }


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_word_model_is_exact(docs, frequent):
    rows = [(i, f"The the É\x0bé\x1cx w{i % 5} w{i} " * (i % 4)) for i in range(40)] + [(50, None), (51, ""), (52, " \n"), (53, "z" * 3000)]
    got = lk.score(docs(rows).withColumn("count", F.lit(1)), tokenizer_file("piece_bpe_32k.model"), 1, frequent).collect()
    want = slow_base(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:4]
        assert r.base_score == pytest.approx(want[r.doc_id][4])
        assert r.score < 0


def test_document_scores_sum_over_all_cuts(docs):
    """With the subwords as they are in the file, so that no fit is needed to know them."""
    path = tokenizer_file("piece_bpe_32k.model")
    model = lk.vocabulary(path)
    logs = dict(zip(model.texts, model.logs))
    rows = [(1, "aé the\n zq\U0001f600"), (2, None), (3, "the the"), (4, "strict")]
    for r in lk.score(docs(rows), path, rounds=0).collect():
        want = model.logs[-2]
        for word in (dict(rows)[r.doc_id] or "").split():
            paths = [[logs.get(x, model.logs[-1] if len(x) == 1 else -math.inf) for x in cut] for cut in cuts("▁" + word, 9)]
            want += math.log(sum(math.exp(sum(path)) for path in paths))
        assert r.score == pytest.approx(want / math.log(10))


def test_batches_are_bounded_by_characters(monkeypatch):
    monkeypatch.setattr(lk, "LATTICE_CHARS", 100)
    words = ["a" * (k % 40) for k in range(300)] + ["b" * 500, "c", "d" * 99]
    batches = [pa.record_batch({"word": pa.array(words[k : k + 70])}) for k in range(0, len(words), 70)]
    got = [table["word"].to_pylist() for table in lk._gathered(iter(batches))]
    assert [w for own in got for w in own] == words
    assert all(len("".join(own[:-1])) <= 100 for own in got) and len(got) < 90


def test_fitting_helps_held_out_documents(spark, small):
    source = lk.documents(spark, small)
    path = tokenizer_file("piece_bpe_32k.model")
    first, fitted = (
        lk.score(source, path, rounds).where("held_out").agg(F.sum("score")).first()[0] for rounds in (0, 2)
    )
    assert fitted > 0.75 * first


def test_empty_table(docs):
    assert lk.score(docs([]), tokenizer_file("piece_bpe_32k.model")).collect() == []
