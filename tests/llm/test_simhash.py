import random
import re

import xxhash
from leaseflow.llm import simhash
from pyspark.sql import functions as F


def slow_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(marks, radius):
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_matches_pairwise_search(spark, docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", " \n", "One", "one", "One two", "É É é", "a\x1cb c d", "x" * 5000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(300)]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(300)] = "new"
            texts.append(" ".join(copy))
    marks = [slow_fingerprint(t) for t in texts]
    want = {i: (f"{marks[i]:016x}", g) for i, g in enumerate(slow_components(marks, 2))}
    got = simhash.near_duplicates(docs(list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want
    assert len({g for _, g in want.values()}) < len(texts) - 20


def test_bk_tree_links_all_within_radius():
    rng = random.Random(1)
    values = list({rng.getrandbits(12) for _ in range(300)})
    for radius in (0, 1, 2):
        found = simhash.representatives(values, radius)
        groups = slow_components(values, radius)
        smallest = {}
        for value, group in zip(values, groups):
            smallest[group] = min(value, smallest.get(group, value))
        assert found == {v: smallest[g] for v, g in zip(values, groups)}


def test_one_of_each_keeps_columns_and_one_row(spark, docs):
    rows = docs([(3, "a b c d"), (1, "A b c d"), (1, "A b c d"), (None, "q r s t u"), (7, "other words are here")])
    rows = rows.withColumn("mark", F.lit("m")).withColumn("component_id", F.lit(0))
    kept = simhash.one_of_each(rows)
    assert kept.schema == rows.schema
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 7, None]


def test_one_of_each_tells_texts_apart_without_unique_ids(docs):
    first, second, third, fourth = (" ".join(f"{x}{i}" for i in range(50)) for x in "abcd")
    rows = [(None, first), (None, second), (None, second), (5, third), (5, fourth), (5, fourth), (4, third), (None, fourth)]
    kept = simhash.one_of_each(docs(rows)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, first), (None, second), (4, third), (5, fourth)], key=str)


def test_empty_table(docs):
    assert simhash.near_duplicates(docs([])).collect() == []
    assert simhash.one_of_each(docs([])).collect() == []
