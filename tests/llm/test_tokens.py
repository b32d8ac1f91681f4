from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from leaseflow.llm import tokens
from leaseflow.llm.batches import documents
from leaseflow.llm.encoding import encoder, tokenizer_file
from tokenizers import Tokenizer

BYTES = "byte_bpe_50k.json"
NAMES = ["<|endoftext|>", "<|startoftext|>"]
ODD = st.lists(st.sampled_from([*" \n\t\r\x1c\x85\xa0 ab'sZé́Σ1!.<|>​漢", *NAMES]), max_size=30).map("".join)


@cache
def plain_tokenizer(path, special_names):
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = not special_names
    return plain


@settings(max_examples=400, deadline=None)
@given(ODD, st.booleans())
def test_parts_give_the_ids_of_the_whole_text(text, special_names):
    for name in (BYTES, "word_bpe_49k.json"):
        path = tokenizer_file(name)
        whole = plain_tokenizer(path, special_names)
        ids, bounds = encoder(path, special_names)(pa.array(["a b", text, None]), 7)
        assert ids[bounds[1] : bounds[2]].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 7]


def test_names_of_special_tokens(spark, docs, tmp_path):
    text = f"a {NAMES[0]} b{NAMES[0]}"
    for special_names in (False, True):
        path = str(tmp_path / str(special_names))
        tokens.write_tokens(docs([(1, text)]), path, tokenizer_file(BYTES), 2, special_names=special_names)
        assert tokens.read_tokens(spark, path).first().ids.count(50256) == 2 * special_names


def test_files_hold_documents_in_order(spark, docs, tmp_path):
    rows = [(5, "five words are here now"), (2, None), (9, "x " * 30_000), (1, ""), (9, "other"), (None, "none"), (2, None)]
    path = str(tmp_path / "tokens")
    tokens.write_tokens(docs(rows), path, tokenizer_file(BYTES), 2, row_group_mb=1, page_kb=1)
    got = tokens.read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 2, 5, 9, 9]
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got[:-1]]]).tolist()
    plain = Tokenizer.from_file(tokenizer_file(BYTES))
    want = sorted((str(i), *plain.encode(t or "", add_special_tokens=False).ids, 2) for i, t in rows)
    assert sorted((str(r.doc_id), *r.ids) for r in got) == want
    for file in Path(path).glob("*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(k).path_in_schema: group.column(k) for k in range(group.num_columns)}
        assert all(c.has_column_index and c.has_offset_index for c in columns.values())
        assert "DELTA_BINARY_PACKED" in columns["n_tokens"].encodings
        assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings


def test_empty_table(spark, docs, tmp_path):
    tokens.write_tokens(docs([]), str(tmp_path / "tokens"), tokenizer_file(BYTES), 2)
    assert tokens.read_tokens(spark, str(tmp_path / "tokens")).collect() == []


def test_whole_table(spark, small):
    plain, start, want = Tokenizer.from_file(tokenizer_file(BYTES)), 0, []
    for doc_id, text in sorted(tuple(r) for r in documents(spark, small).select("doc_id", "text").collect()):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in tokens.token_files(spark, small).collect()) == want
