import random
import re
from collections import Counter

import pytest
from leaseflow.llm import spellings


def counted(rows):
    words = (re.sub("[A-Z]", lambda m: m[0].lower(), x) for _, text in rows for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}


def cuts(word):
    """The word with each letter left open, and with each place for one more."""
    return {word[:k] + "?" + word[k + 1 :] for k in range(len(word))} | {word[:k] + "?" + word[k:] for k in range(len(word) + 1)}


def slow(words):
    index, out = {}, {}
    for word in words:
        for cut in cuts(word):
            index.setdefault(cut, set()).add(word)
    for word, n in words.items():
        near = {x for cut in cuts(word) for x in index[cut] if x != word and abs(len(x) - len(word)) <= 1}
        near = {x for x in near if len(x) != len(word) or sum(a != b for a, b in zip(x, word)) == 1}
        near = {x for x in near if len(x) == len(word) or any(max(x, word, key=len)[:k] + max(x, word, key=len)[k + 1 :] == min(x, word, key=len) for k in range(len(x) + 1))}
        form = min(near, key=lambda x: (-words[x], x), default=None)
        form = form if form and words[form] >= 2 * n else None
        out[word] = [form, n, len(near), words[form] if form else None]
    def root(word):
        return root(out[word][0]) if out[word][0] else word
    return {(w, form, root(w), *rest) for w, (form, *rest) in out.items()}


@pytest.mark.parametrize("branch", [2, 5000])
def test_matches_a_search_of_all_pairs(spark, docs, monkeypatch, branch):
    monkeypatch.setattr(spellings, "BRANCH_WORDS", branch)
    monkeypatch.setattr(spellings, "BLOCK", 50)
    rng = random.Random(branch)
    long = "ab" * 60
    words = ["".join(rng.choices("abcÀéÿ÷", k=rng.randint(4, 7))) for _ in range(120)]
    rows = [(k, "Zürich, ".join(rng.choices(words, range(len(words), 0, -1), k=60))) for k in range(40)]
    rows += [(None, None), (50, ""), (51, "日本 word-word WORDS words Words wordz"), (None, "words words"), (3, rows[3][1])]
    rows += [(60, "colour " * 3 + "colours " * 7 + "colourss " * 20 + f"{long} {long}c {long[1:]} x{long[1:]} " * 4)]
    table = docs(rows)
    want = counted(rows)
    assert {r.word: r.n for r in spellings.count_words(table).collect()} == want
    got = spellings.spelling_variants(spellings.count_words(table)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == slow(want)
    assert any(r.root not in (r.word, r.form) for r in got) and any(len(r.word) > 100 and r.n_near for r in got)


def test_empty_table(spark, docs):
    assert spellings.spelling_variants(spellings.count_words(docs([]))).collect() == []


def test_whole_table(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    table = spark.read.parquet(f"{small}/documents.parquet")
    assert {tuple(r) for r in spellings.spelling_variants(spellings.count_words(table)).collect()} == slow(counted(rows))
