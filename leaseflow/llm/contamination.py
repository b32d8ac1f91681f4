"""Finds and removes benchmark passages in training documents.

Items and documents are compared as words: runs of ASCII letters and digits
and of any other characters above ASCII, with A-Z in lower case. The items form
one generalised suffix automaton, which recognises every run of words of any
item. A document's words stream through it while the length of the longest
match that ends at the current word is tracked: a match of ``window`` words or
more is contamination, and so is a whole item that is shorter than that.

A benchmark is a stated set of items. It is read in blocks of bounded size, and
every block is held against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow.llm.batches import documents, slices, text_key, utf8

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))

#: Bytes as they are compared: what isn't part of a word becomes a space.
NORMAL = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in bytes(range(256)).lower())


class Items:
    """Benchmark items as a suffix automaton, built once per worker process."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items, self.window = items, window

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window}

    def _state(self, length: int, link: int = -1, edges: dict[int, int] | None = None) -> int:
        self.length.append(length)
        self.link.append(link)
        self.edges.append(dict(edges or {}))
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` that holds the longest run of ``state`` and
        the word; where it also holds longer runs, these are parted from it."""
        after = self.edges[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        short = self._state(self.length[state] + 1, self.link[after], self.edges[after])
        self.link[after] = short
        while state >= 0 and self.edges[state].get(word) == after:
            self.edges[state][word] = short
            state = self.link[state]
        return short

    def _append(self, last: int, word: int) -> int:
        if word in self.edges[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1)
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = new
            last = self.link[last]
        self.link[new] = 0 if last < 0 else self._split(last, word)
        return new

    @cached_property
    def words(self) -> dict[bytes, int]:
        """Numbers from 1 for all words of the items. Building them builds the
        automaton: per state its longest run, its edges by word, and its link to
        the state of the longest suffix that occurs in more places."""
        self.length, self.link, self.edges = [], [], []
        numbers: dict[bytes, int] = {}
        self._state(0)
        runs = []
        for name, text in self.items:
            run = [numbers.setdefault(w, len(numbers) + 1) for w in text.translate(NORMAL).split()]
            runs.append((name, run))
            last = 0
            for word in run:
                last = self._append(last, word)
        self._own(runs)
        return numbers

    def _own(self, runs: list[tuple[str, list[int]]]) -> None:
        """Notes which items hold each window, at the state of that window."""
        self.at_window = list(range(len(self.length)))
        for state in np.argsort(self.length, kind="stable").tolist()[1:]:
            if self.length[self.link[state]] >= self.window:
                self.at_window[state] = self.at_window[self.link[state]]
        self.owners: dict[int, set[str]] = {}
        self.whole: dict[int, tuple[int, set[str]]] = {}
        for name, run in runs:
            state = 0
            for count, word in enumerate(run, 1):
                state = self.edges[state][word]
                if count >= self.window:
                    self.owners.setdefault(self.at_window[state], set()).add(name)
            if 0 < len(run) < self.window:
                self.whole.setdefault(state, (len(run), set()))[1].add(name)
        sizes = [min(len(run), self.window) for _, run in runs if run]
        self.shortest = min(sizes, default=0)

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Contaminated spans of a document, as word positions with the end
        exclusive, disjoint and in order, and the items found in them."""
        numbers = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.shortest:
            return spans, found
        # No match crosses a word that no item has.
        breaks = np.concatenate(([-1], np.flatnonzero(numbers == 0), [len(words)]))
        for k in np.flatnonzero(np.diff(breaks) > self.shortest).tolist():
            start, end = int(breaks[k]) + 1, int(breaks[k + 1])
            self._stream(numbers[start:end].tolist(), start, spans, found)
        return spans, found

    def _stream(self, run: list[int], at: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        edges, link, length, window, whole = self.edges, self.link, self.length, self.window, self.whole
        state = matched = 0
        for at, word in enumerate(run, at + 1):
            while word not in edges[state]:
                state = link[state]
                matched = length[state]
            state = edges[state][word]
            matched += 1
            hit = 0
            if matched >= window:
                hit = matched
                found |= self.owners[self.at_window[state]]
            if whole:
                suffix = state
                while suffix > 0:
                    size, names = whole.get(suffix, (0, ()))
                    if 0 < size <= matched:
                        hit = max(hit, size)
                        found.update(names)
                    suffix = link[suffix]
            if hit:
                start = at - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))


def _blocks(benchmark: DataFrame, window: int, block_chars: int) -> Iterator[Items]:
    block, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        block.append((name or "", (text or "").encode()))
        size += len(block[-1][1])
        if size >= block_chars:
            yield Items(block, window)
            block, size = [], 0
    yield Items(block, window)


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 2_000_000) -> DataFrame:
    """Which words of each document lie in benchmark passages.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. Returns doc_id, digest (of the text), n_words, spans (start
    and end of word runs, disjoint, in order), items (sorted as strings) and copies.
    Null texts have no words, and items without words never occur. Rows with
    equal doc_id and text give one row, with their number in ``copies``. Items may repeat, and a null item_id
    counts as an empty name. Without documents there are no rows.
    """
    context = docs.sparkSession.sparkContext
    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", text_key(F.col("text")).alias("digest"), "text")
    shape = f"doc_id {kind}, digest long, n_words long, spans {SPANS.simpleString()}, items array<string>"
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def scan(block: Items) -> DataFrame:
        shared = context.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                texts = [x.translate(NORMAL).split() for x in utf8(batch["text"])]
                found = [shared.value.matches(x) for x in texts]
                spans = [[{"start": a, "stop": b} for a, b in x[0]] for x in found]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "digest": batch["digest"],
                        "n_words": pa.array(map(len, texts), pa.int64()),
                        "spans": pa.array(spans, spans_type),
                        "items": pa.array([sorted(x[1]) for x in found], pa.list_(pa.string())),
                    }
                )

        return source.mapInArrow(run, shape)

    scans = [scan(block) for block in _blocks(benchmark, window, block_chars)]
    merged = reduce(DataFrame.unionByName, scans).groupBy("doc_id", "digest").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / len(scans)).cast("int").alias("copies"),
    )
    return merged.withColumn("spans", _disjoint("spans"))


@F.arrow_udf(SPANS)
def _disjoint(lists: pa.Array) -> pa.Array:
    """Joins spans of a sorted list that overlap or touch."""
    out = []
    for spans in lists.to_pylist():
        joined: list[dict] = []
        for span in spans or ():
            if joined and span["start"] <= joined[-1]["stop"]:
                joined[-1]["stop"] = max(joined[-1]["stop"], span["stop"])
            else:
                joined.append(span)
        out.append(joined)
    return pa.array(out, lists.type)


def _cut(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMAL))]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : words[span["start"]][0]])
        at = words[span["stop"] - 1][1]
    return b"".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """The documents without benchmark passages.

    Passages of ``window`` words or more, and whole shorter items, are cut out
    of the texts. Documents of which they cover more than ``max_share`` of the
    words go altogether. The columns are those of ``docs``; texts without a
    passage stay as they are, and repeated rows stay repeated.
    """

    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rest = [_cut(text, own).decode() for text, own in zip(utf8(texts), spans.to_pylist())]
        return pa.array(rest, pa.string())

    hits = overlaps(docs, benchmark, window).where(F.size("spans") > 0)
    covered = F.aggregate("spans", F.lit(0), lambda total, x: total + x["stop"] - x["start"])
    hits = hits.select("doc_id", "digest", "spans", (covered > F.col("n_words") * max_share).alias("mostly"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("own"))
    same = rows["id"].eqNullSafe(hits["doc_id"]) & (rows["own"] == hits["digest"])
    found = rows.join(hits, same, "left").where(~F.coalesce("mostly", F.lit(False)))
    dirty = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    cut = found.select("row", "spans", without(dirty, F.coalesce("spans", F.array().cast(SPANS))).alias("rest"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.col("rest"))
    return cut.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document in ``documents`` repeats ``benchmark`` items."""
    found = overlaps(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0), lambda total, x: total + x["stop"] - x["start"]).cast("long")
    found = found.select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
