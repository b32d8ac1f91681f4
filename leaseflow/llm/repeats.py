"""Removes passages that stand in more than one place, to the byte.

A passage is a string of ``length`` bytes. Repeats are found by ranking strings that
grow until they are unique or as long as a passage. Ranking every position of a
corpus would take many times its size, so that positions are sampled by content: each
passage is ranked at the one of its 100-byte strings with the lowest digest (its core).
Equal passages have equal cores at the same place. So a core that is found once
rules out all passages around it, which settles most of a corpus in one round. The few
places where a repeat begins or ends are left. There the strings that neighbouring
passages have in common are ranked, first those of 200 bytes and then longer ones,
until whole passages are compared.

Spark counts equal strings with partial sums, so that a passage found in a third of all
documents is no larger a group than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseflow.llm.batches import documents, slices
from leaseflow.session import write_scratch

#: Bytes hashed at once.
CHUNK = 1 << 17
#: Low bits of a sampling digest that hold the position, so that ties go to the first.
PLACE = np.uint64((1 << 18) - 1)
#: An odd number; strings are hashed as polynomials in it, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
TEXT_KEY = ["key1", "key2"]
PLACE_KEY = ["core", "around"]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads each bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Strings:
    """Digests of the strings in a run of bytes."""

    weights = _mix(np.arange(1, 257, dtype=np.uint64))
    powers = _powers(BASE, CHUNK + 4096)
    inverse = _powers(pow(BASE, -1, 1 << 64), CHUNK + 4096)

    def __init__(self, data: np.ndarray):
        terms = self.weights[data] * self.powers[: len(data)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def digests(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _mix((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    more = width - done
    return np.minimum(values[: len(values) - more], values[more:]) if more else values


def _sampled(data: np.ndarray, bounds: np.ndarray, length: int, core: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of passages that share a core: text, start, passages, place of the core,
    and the digests of the core and of all the bytes that the run covers."""
    for first in range(0, len(data) - length + 1, CHUNK):
        own = data[first : first + CHUNK + length - 1]
        strings = Strings(own)
        places = np.arange(len(own) - core + 1)
        digests = strings.digests(places, core)
        cores = (_lowest((digests & ~PLACE) | places.astype(np.uint64), length - core + 1) & PLACE).astype(np.int64)
        inner = bounds[(bounds > first) & (bounds < first + len(cores))] - first
        starts = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(cores)) + 1, inner)))
        text = np.searchsorted(bounds, starts + first, side="right") - 1
        # A passage doesn't reach into the next text.
        ends = np.minimum(np.append(starts[1:], len(cores)), bounds[text + 1] - first - length + 1)
        some = ends > starts
        text, starts, ends = text[some], starts[some], ends[some]
        at = cores[starts]
        around = strings.digests(starts, ends - starts + length - 1)
        yield text, starts + first - bounds[text], ends - starts, at - starts, digests[at].view(np.int64), around.view(np.int64)


def _runs(texts: DataFrame, length: int, core: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            body = batch["body"].cast(pa.large_binary())
            bounds = np.frombuffer(body.buffers()[1], np.int64)[body.offset : body.offset + len(body) + 1]
            data = np.frombuffer(body.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
            for text, *columns in _sampled(data, bounds - bounds[0], length, core):
                keys = [batch[key].take(pa.array(text)) for key in TEXT_KEY]
                yield pa.record_batch([*keys, *map(pa.array, columns)], [*TEXT_KEY, "start", "passages", "place", *PLACE_KEY])

    return texts.mapInArrow(run, "key1 long, key2 long, start long, passages long, place long, core long, around long")


def _strings(runs: DataFrame, length: int, size: int) -> DataFrame:
    """The strings of ``size`` bytes that neighbouring passages have in common.

    Passages are numbered from the one that begins at the core backwards. Each
    ``length - size + 1`` of them, from ``low`` to ``high`` of these groups, share a
    string, which is numbered like its group."""
    width = length - size + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bodies = [np.frombuffer(x, np.uint8) for x in batch["body"].to_pylist()]
            bounds = np.cumsum([0, *map(len, bodies)])
            low, high = (batch[name].to_numpy() for name in ("low", "high"))
            counts = high - low + 1
            owner = np.repeat(np.arange(len(bodies)), counts)
            group = np.arange(len(owner)) - np.repeat(counts.cumsum() - counts, counts) + low[owner]
            starts = batch["place"].to_numpy()[owner] - group * width
            found = np.empty(len(owner), np.uint64)
            for k, body in enumerate(bodies):
                own = slice(counts[:k].sum(), counts[: k + 1].sum())
                found[own] = Strings(body).digests(starts[own], size)
            keys = [batch[name].take(pa.array(owner)) for name in PLACE_KEY]
            yield pa.record_batch([*keys, pa.array(group), pa.array(found.view(np.int64))], [*PLACE_KEY, "group", "string"])

    return runs.select(*PLACE_KEY, "place", "low", "high", "body").mapInArrow(run, "core long, around long, group long, string long")


def _ranked(runs: DataFrame, length: int, size: int) -> DataFrame:
    """The runs with a string of ``size`` bytes that another run has too.

    ``nearest`` and ``furthest`` bound the passages that may be repeats, as bytes from
    their start to the core."""
    width = length - size + 1
    groups = (F.floor(F.col(name) / width).alias(to) for name, to in (("nearest", "low"), ("furthest", "high")))
    strings = _strings(runs.select("*", *groups), length, size)
    repeated = strings.groupBy("core", "string").count().where("count > 1").drop("count")
    # Only the outer groups matter: all passages of a run hold its core, so that those between add no bytes.
    reach = strings.join(repeated, ["core", "string"]).groupBy(*PLACE_KEY).agg(
        (F.min("group") * width).alias("low"), (F.max("group") * width + width - 1).alias("high")
    )
    bounds = F.greatest("nearest", "low").alias("nearest"), F.least("furthest", "high").alias("furthest")
    rest = [c for c in runs.columns if c not in ("nearest", "furthest")]
    return runs.join(reach, PLACE_KEY).select(*rest, *bounds)


def repeated_spans(texts: DataFrame, length: int = 400, core: int = 100) -> DataFrame:
    """Spans of bytes (start, end) that repeated passages cover, by text.

    Reads key1, key2 (a digest of the text) and body. Equal texts give their spans once.
    """
    runs = write_scratch(_runs(texts, length, core), "runs")
    cores = runs.groupBy("core").agg(F.count("*").alias("n"), F.min("around").alias("one"), F.max("around").alias("other"))
    # Spark splits a hot core or text only if both sides of a join come straight from a table.
    cores = write_scratch(cores.where("n > 1").drop("n"), "repeated-cores")
    seen = write_scratch(runs.join(cores, "core"), "seen-runs")
    span = F.col("start"), (F.col("start") + F.col("passages") + length - 1).alias("end")
    whole = seen.where("one = other").select(*TEXT_KEY, *span).distinct()
    # Where the same core stands in different surroundings, one run speaks for all equal ones.
    place = F.struct(*TEXT_KEY, "start", "passages", "place")
    mixed = seen.where("one != other").groupBy(*PLACE_KEY).agg(F.count("*").alias("copies"), F.min(place).alias("at"))
    mixed = write_scratch(mixed.select(*PLACE_KEY, "copies", "at.*"), "mixed-runs")
    whole = whole.unionByName(
        seen.join(mixed.where("copies > 1").select(*PLACE_KEY), PLACE_KEY).select(*TEXT_KEY, *span).distinct()
    )
    wanted = mixed.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct(*PLACE_KEY, "copies", "start", "passages", "place")).alias("own"))
    wanted = write_scratch(wanted, "wanted-runs")
    bytes_of = lambda run: F.struct(run.alias("run"), F.substring("body", run.start.cast("int") + 1, (run.passages + length - 1).cast("int")).alias("body"))
    edges = texts.join(wanted, TEXT_KEY).select(*TEXT_KEY, F.explode(F.transform("own", bytes_of)).alias("run"))
    edges = edges.select(*TEXT_KEY, "run.run.*", "run.body").dropDuplicates(PLACE_KEY)
    edges = edges.withColumns({"nearest": F.col("place") - F.col("passages") + 1, "furthest": F.col("place")})
    for size in (2 * core, length - length // 12, length):
        edges = write_scratch(_ranked(edges, length, size), "edges")
    core_at = F.col("start") + F.col("place")
    cut = edges.where("copies = 1").select(
        *TEXT_KEY, (core_at - F.col("furthest")).alias("start"), (core_at - F.col("nearest") + length).alias("end")
    )
    return whole.unionByName(cut)


def _merged(spans: np.ndarray) -> np.ndarray:
    """Sorted spans with those that touch made one."""
    spans = spans[np.argsort(spans[:, 0])]
    reached = np.maximum.accumulate(spans[:, 1])
    opens = np.append(True, spans[1:, 0] > reached[:-1])
    return np.column_stack([spans[opens, 0], reached[np.append(np.flatnonzero(opens)[1:] - 1, len(spans) - 1)]])


def drop_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of each text without the bytes of repeated passages.

    Reads ``doc_id`` and ``text``; a null text is empty. Each byte goes that lies in a
    string of ``length`` bytes that also starts anywhere else, in the same text or
    another; all copies go, the first one too. ``length`` is 200 to 4096. Returns
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the bytes
    left, which may end within a character). Every row has its own result, repeated
    or without a doc_id or not; texts shorter than a passage stay as they are, and an
    empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keys = F.xxhash64(text).alias("key1"), F.xxhash64(F.lit(1), text).alias("key2")
    texts = docs.select("doc_id", *keys, text.cast("binary").alias("body"))
    spans = repeated_spans(texts.select(*TEXT_KEY, "body"), length)
    by_text = spans.groupBy(*TEXT_KEY).agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("spans"))
    by_text = write_scratch(by_text, "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for body, spans in zip(batch["body"].to_pylist(), batch["spans"]):
                if not spans.is_valid:
                    rows.append((len(body), 0, 0, body))
                    continue
                gone = _merged(spans.values.to_numpy().reshape(-1, 2))
                edges = [0, *gone.ravel().tolist(), len(body)]
                kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(body), len(body) - len(kept), len(gone), kept))
            *counts, kept = zip(*rows)
            columns = [pa.array(x, pa.int64()) for x in counts]
            yield pa.record_batch([batch["doc_id"], *columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(by_text, TEXT_KEY, "left").select("doc_id", "body", "spans")
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and a digest of each text in ``documents`` without its repeated passages."""
    kept = drop_repeats(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
