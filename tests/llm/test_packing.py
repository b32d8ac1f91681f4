import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from leaseflow.llm import packing
from leaseflow.llm.encoding import tokenizer_file
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORDS = "word_bpe_49k.json"


def test_plan_places_each_piece_once_and_fills_sequences():
    rng = random.Random(2)
    for capacity, top in ((10, 10), (100, 60), (512, 512), (512, 90)):
        counts = Counter(min(top, 1 + int(rng.expovariate(4 / top))) for _ in range(5000))
        made = packing.plan(counts, capacity)
        spans = defaultdict(list)
        for length, n in counts.items():
            for seq, offset in zip(*made.place(np.full(n, length), np.arange(n))):
                spans[seq].append((offset, offset + length))
        assert sorted(spans) == list(range(made.total))
        for own in spans.values():
            own.sort()
            assert own[0][0] == 0 and own[-1][1] <= capacity
            assert all(a[1] == b[0] for a, b in zip(own, own[1:]))
        least = -(-sum(x * n for x, n in counts.items()) // capacity)
        assert made.total <= least * 1.01 + 1


def test_exact_complements_respect_the_stock():
    stock = packing.Stock({5: 1, 3: 2, 2: 1}, 20)
    assert stock.exact(5) == (5,)
    assert stock.exact(6) == (3, 3)
    assert stock.exact(8) == (5, 3)
    assert stock.exact(10) == (5, 3, 2)
    assert stock.exact(4) == () and stock.exact(9) == () and stock.exact(15) == ()


def test_pieces_are_whole_documents(spark, docs):
    rows = [(1, "Hello, wörld!"), (2, None), (3, ""), (4, "many words " * 400), (4, "many words " * 400), (None, "x")]
    path = tokenizer_file(WORDS)
    got = packing.pack(docs(rows).withColumn("length", F.lit("x")), path, 1, 100, keep_ids=True).collect()
    plain = Tokenizer.from_file(path)
    want = Counter(tuple([i, *plain.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows)
    by_row = defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) and r.ids_crc32 == crc32(np.array(r.ids, "<u4"))
        by_row[r.doc_id].append(r)
    for doc_id, own in by_row.items():
        copies = sum(i == doc_id for i, _ in rows)
        own.sort(key=lambda r: r.piece)
        ids = [x for r in own[::copies] for x in r.ids]
        assert want[tuple([doc_id, *ids])] == copies
        assert [r.start for r in own[::copies]] == list(range(0, len(ids), 100))
    by_sequence = defaultdict(list)
    for r in got:
        by_sequence[r.sequence_id].append((r.offset, r.offset + r.length))
    for own in by_sequence.values():
        own.sort()
        assert own[0][0] == 0 and own[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(own, own[1:]))
    assert packing.pack(docs([]), path, 1).collect() == []


def test_whole_table(spark, small):
    got = packing.packed_documents(spark, small)
    total, sequences = got.agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert sequences <= -(-total // 4096) * 1.01 + 1
