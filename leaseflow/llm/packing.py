"""Packs documents into training sequences of bounded length.

Only lengths matter for packing, and there are no more lengths than tokens in a
sequence. So the plan is made from the number of pieces per length and is of
bounded size whatever the corpus: it says which lengths share a sequence, and how
many sequences are filled alike. Pieces are then numbered within their length
and look up their place. Token ids are only part of the result on request, and then
move with the pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaseflow.llm.batches import documents, slices
from leaseflow.llm.encoding import encoder, tokenizer_file
from leaseflow.session import write_scratch


class Stock:
    """How many pieces of each length are still to be packed.

    Pairs of lengths are indexed by their sum, once for each sum. Stock only goes
    down, so that a pair that can't be served any more leaves the index for good, and a
    gap that no three lengths fill stays so.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.pairs: dict[int, list[int]] = {}
        self.unfilled: set[int] = set()

    def _has(self, *lengths: int) -> bool:
        return all(self.left[x] >= n for x, n in Counter(lengths).items())

    def _longer(self, total: int) -> list[int]:
        """The longer length of each pair with this sum, in ascending order; the last
        one can be served."""
        if total not in self.pairs:
            longer = np.arange((total + 1) // 2, total)
            self.pairs[total] = longer[(self.left[longer] > 0) & (self.left[total - longer] > 0)].tolist()
        found = self.pairs[total]
        while found and not self._has(found[-1], total - found[-1]):
            found.pop()
        return found

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths that fill the gap exactly, longest first."""
        if self.left[gap]:
            return (gap,)
        if found := self._longer(gap):
            return found[-1], gap - found[-1]
        if gap in self.unfilled:
            return ()
        for x in (np.flatnonzero(self.left[1 : gap - 1]) + 1)[::-1].tolist():
            if 3 * x < gap:
                break
            found = self._longer(gap - x)
            for k in range(bisect_right(found, x) - 1, -1, -1):
                if self._has(x, found[k], gap - x - found[k]):
                    return x, found[k], gap - x - found[k]
        self.unfilled.add(gap)
        return ()

    def longest(self, most: int) -> int:
        """The longest length up to ``most``; 0 if there is none."""
        fits = np.flatnonzero(self.left[1 : most + 1])
        return int(fits[-1]) + 1 if len(fits) else 0


@dataclass
class Plan:
    """Where the pieces of each length go.

    Entry i places ``counts[i]`` pieces of one length, from number
    ``keys[i] % RANKS`` of that length on, in consecutive sequences from
    ``sequences[i]`` on, each at ``offsets[i]``.
    """

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    total: int

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = lengths * RANKS + ranks
        entry = np.searchsorted(self.keys, keys, side="right") - 1
        return self.sequences[entry] + keys - self.keys[entry], self.offsets[entry]


#: More than there are pieces of one length.
RANKS = 1 << 48


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Fills sequences from the longest piece left.

    A gap is filled exactly by one, two or three pieces if their lengths are in
    stock. Otherwise the longest piece that fits goes in, which leaves the
    smallest gap, and the rest is tried again. What was found is repeated
    for as long as the stock lasts.
    """
    stock, used, total, entries = Stock(counts, capacity), np.zeros(capacity + 1, np.int64), 0, []
    while first := stock.longest(capacity):
        chosen = [first]
        stock.left[first] -= 1
        gap = capacity - first
        while gap:
            more = stock.exact(gap) or (stock.longest(gap),)
            if not more[0]:
                break
            chosen += more
            for x in more:
                stock.left[x] -= 1
            gap -= sum(more)
        times = 1 + min(stock.left[x] // n for x, n in Counter(chosen).items())
        offset = 0
        for x in chosen:
            entries.append((x * RANKS + used[x], total, offset))
            used[x] += times
            stock.left[x] -= times - 1
            offset += x
        total += times
    columns = np.array(sorted(entries), np.int64).reshape(-1, 3).T
    return Plan(*columns, int(total))


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool, special_names: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            rows, pieces = [], []
            ids, ends = encoder(tokenizer, special_names)(batch["text"], end_id)
            for k, (first, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                for piece, start in enumerate(range(first, end, capacity)):
                    own = ids[start : min(end, start + capacity)]
                    rows.append((k, piece, start - first, len(own), crc32(own), part, seen[len(own)]))
                    pieces.append(own)
                    seen[len(own)] += 1
            at, piece, *longs = map(np.array, zip(*rows))
            names = ("start", "length", "ids_crc32", "part", "nth")
            columns = {"doc_id": batch["doc_id"].take(pa.array(at)), "piece": pa.array(piece, pa.int32())}
            columns |= {name: pa.array(values, pa.int64()) for name, values in zip(names, longs)}
            yield pa.record_batch(columns | ({"ids": pa.array(pieces, pa.list_(pa.int32()))} if keep_ids else {}))

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part long, nth long"
    return docs.select("doc_id", "text").mapInArrow(run, shape + ", ids array<int>" * keep_ids)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, keep_ids: bool = False, special_names: bool = False
) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Reads ``doc_id`` and ``text``. A document is the ids of its text and then
    ``end_id``; a null or empty text is that id alone. Only documents longer than
    ``capacity`` are cut, and all their pieces but the last are full. Returns
    doc_id, piece (from 0), start (ids of the document before the piece),
    length, ids_crc32, sequence_id, offset (gapless from 0 in each sequence)
    and, with ``keep_ids``, ids. Each row is a document of its own, repeated
    or without a doc_id or not. An empty table gives no rows. With ``special_names``, the
    name of a special token in a text is that token.
    """
    pieces = write_scratch(_pieces(docs, tokenizer, end_id, capacity, keep_ids, special_names), "pieces")
    # Bounded: at most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(plan(counts, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        found = shared.value.place(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    kept = ["ids"] if keep_ids else []
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*", *kept)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4096 tokens."""
    return pack(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=1, special_names=True)
