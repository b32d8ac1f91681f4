"""Text quality scores from a factorisation machine.

A document is a sparse vector of hashed words and of buckets of structure
statistics: its length, its shares of capitals, digits, line breaks and each
punctuation mark, its word and line lengths and how often it repeats words.
Besides a weight per feature, each feature has a short vector, and each pair
of features adds the inner product of their vectors. With the identity

    sum of pairs <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2

a score takes time linear in the number of features.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseflow.llm.batches import SLICE_ROWS, documents, slices, text_key, utf8

WORD_SLOTS = 1 << 16
#: Each statistic has this many buckets.
BUCKETS = 16
MARKS = string.punctuation.encode()
STATISTICS = 10 + len(MARKS)
SLOTS = WORD_SLOTS + STATISTICS * BUCKETS
#: A statistic weighs as much as this share of all the words together.
STATISTIC_WEIGHT = 0.3
LETTERS = {"upper": slice(65, 91), "lower": slice(97, 123), "digit": slice(48, 58), "other": slice(128, 256)}


def _bucket(value: float) -> int:
    return min(BUCKETS - 1, int(math.log2(1 + value)))


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text; an empty text has statistics only."""
    words = text.lower().split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    length, n_words = max(1, len(text)), max(1, len(words))
    n_lines = int(counts[10]) + 1
    distinct = set(words)
    shares = [counts[x].sum() / length for x in LETTERS.values()]
    shares += [1 - len(distinct) / n_words, n_lines / length, *(counts[MARK_BYTES] / length)]
    sizes = [len(text), len(words), 16 * length / n_words, length / n_lines]
    levels = [_bucket(4000 * x) for x in shares] + [_bucket(x) for x in sizes]
    slots = np.empty(len(distinct) + STATISTICS, np.int64)
    slots[: len(distinct)] = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % WORD_SLOTS
    slots[len(distinct) :] = WORD_SLOTS + np.arange(STATISTICS) * BUCKETS + levels
    values = np.full(len(slots), STATISTIC_WEIGHT)
    values[: len(distinct)] = 1 / math.sqrt(max(1, len(distinct)))
    return slots, values


MARK_BYTES = np.frombuffer(MARKS, np.uint8)


@dataclass
class FactorisationMachine:
    """Weights of single features and vectors for their pairs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logit(self, slots: np.ndarray, values: np.ndarray) -> float:
        parts = self.vectors[slots] * values[:, None]
        pairs = (parts.sum(axis=0) ** 2 - (parts**2).sum(axis=0)).sum() / 2
        return float(self.bias + self.weights[slots] @ values + pairs)

    def probability(self, text: bytes) -> float:
        """Between 0 and 1; the higher, the likelier is label 1."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.logit(*features(text))))))


def fit(
    samples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    rank: int = 8,
    epochs: int = 12,
    batch_rows: int = 64,
    rate: float = 0.1,
    decay: float = 1e-4,
    seed: int = 1,
) -> FactorisationMachine:
    """Trains on feature vectors by AdaGrad steps on the log loss.

    Without samples, every score is one half."""
    if not samples:
        return FactorisationMachine(0.0, np.zeros(SLOTS), np.zeros((SLOTS, rank)))
    rng = np.random.default_rng(seed)
    weights, vectors, bias = np.zeros(SLOTS), rng.normal(0, 0.02, (SLOTS, rank)), 0.0
    seen_w, seen_v, seen_b = np.full(SLOTS, 1e-2), np.full((SLOTS, rank), 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(samples))
        for start in range(0, len(order), batch_rows):
            rows = order[start : start + batch_rows]
            sizes = np.array([len(samples[r][0]) for r in rows])
            slots = np.concatenate([samples[r][0] for r in rows])
            values = np.concatenate([samples[r][1] for r in rows])
            begins = np.concatenate(([0], sizes.cumsum()[:-1]))
            parts = vectors[slots] * values[:, None]
            sums = np.add.reduceat(parts, begins)
            pairs = (sums**2 - np.add.reduceat(parts**2, begins)).sum(axis=1) / 2
            logits = bias + np.add.reduceat(weights[slots] * values, begins) + pairs
            errors = 1 / (1 + np.exp(-logits.clip(-30, 30))) - labels[rows]
            each = np.repeat(errors, sizes) * values / len(rows)
            used, place = np.unique(slots, return_inverse=True)
            step_w = np.bincount(place, each, len(used)) + decay * weights[used]
            step_v = decay * vectors[used]
            np.add.at(step_v, place, each[:, None] * (np.repeat(sums, sizes, axis=0) - parts))
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            seen_b += errors.mean() ** 2
            weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            vectors[used] -= rate * step_v / np.sqrt(seen_v[used])
            bias -= rate * errors.mean() / math.sqrt(seen_b)
    return FactorisationMachine(bias, weights, vectors)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def learn(docs: DataFrame, labels: DataFrame, max_samples: int = 8000) -> FactorisationMachine:
    """Fits the scorer to labelled documents that aren't held out.

    At most ``max_samples`` labels are used, chosen by a hash of their doc_id,
    so that the features fit the driver however many labels there are. Each gives
    one sample: of texts that share its doc_id, the one with the smallest digest.
    Labels other than 0 and 1 and labels without a document are left out.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(x) for x in utf8(batch["text"])]
            slots = pa.array([x[0].astype(np.int32) for x in found], pa.list_(pa.int32()))
            values = pa.array([x[1].astype(np.float32) for x in found], pa.list_(pa.float32()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"], "slots": slots, "values": values})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int"))), "doc_id")
    texts = texts.groupBy("doc_id", "quality").agg(F.min_by("text", text_key(F.col("text"))).alias("text"))
    shape = f"doc_id {kind}, quality int, slots array<int>, values array<float>"
    table = texts.mapInArrow(run, shape).toArrow().sort_by("doc_id")
    samples = [(s.values.to_numpy().astype(np.int64), v.values.to_numpy().astype(float)) for s, v in zip(table["slots"], table["values"])]
    return fit(samples, table["quality"].to_numpy())


def score(docs: DataFrame, labels: DataFrame, max_samples: int = 8000) -> DataFrame:
    """``docs`` with a column ``score``: the quality of each whole text.

    Reads ``text``, and ``doc_id`` only to find the texts of labels; a column
    named ``score`` is replaced. Null and empty texts are scored by their
    statistics like any other. Repeated rows are repeated. Without usable
    labels every score is one half. An empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, max_samples))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(start, SLICE_ROWS) for start in range(0, len(texts), SLICE_ROWS))
        return pa.array([model.value.probability(x) for part in parts for x in utf8(part)], pa.float64())

    return docs.withColumn("score", scores("text"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose score is at least ``threshold``, with their columns."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return score(rows, labels).where(F.col("score") >= threshold).select("row.*")


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every text in ``documents``, learned from ``labels``."""
    scored = score(documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet"))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
