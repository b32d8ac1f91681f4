"""Document probabilities from all ways to cut words into subwords.

The subwords are those of an existing tokenizer. A document is a sequence of them
that ends with an end mark, and its probability is the sum over all sequences
that spell it. A subword with a word-start mark begins each word, so the sum is
the product of one sum per word, which a forward recursion in log space finds.

The vocabulary's scores give the first subword probabilities. They are then fitted
to the counts of all distinct training words: how often each subword is used, over
all cuts weighed by their probability, gives its next probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leaseflow.llm.batches import documents
from leaseflow.llm.encoding import tokenizer_file
from leaseflow.session import write_scratch

WORD_START = "▁"
CODE_POINTS = 0x110000
#: Characters of words taken at once; the recursion runs over all words together.
LATTICE_CHARS = 1_000_000
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Added to each subword's expected count, so that none becomes impossible.
SMOOTHING = 0.01


class Subwords:
    """A vocabulary with natural log probabilities. The last two entries are the
    end mark and any single character that no subword covers."""

    def __init__(self, texts: list[str], logs: np.ndarray):
        self.texts, self.logs = texts, logs

    def __getstate__(self) -> dict:
        return {"texts": self.texts, "logs": self.logs}

    @cached_property
    def index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted digests, their entries, and which leading digest bits occur."""
        digests = np.array([self._digest(x) for x in self.texts], np.uint64)
        order = np.argsort(digests)
        present = np.zeros(1 << 20, bool)
        present[digests >> np.uint64(44)] = True
        return digests[order], order, present

    @staticmethod
    def _digest(text: str) -> int:
        value = 0
        for c in text:
            value = (value * int(HASH_FACTOR) + ord(c) + 1) % (1 << 64)
        return value

    def edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """The lattice of all words, side by side.

        Returns the first node of each word (and one after the last), then per edge
        its start, its end and its subword, and where groups of edges begin. Edges
        are in order of their start within the word, and edges of a group neither
        share an end nor lead to each other's start.
        """
        marked = [WORD_START + word for word in words]
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        first = np.cumsum([0, *(sizes + 1)])
        offset = np.arange(len(codes)) - np.repeat(sizes.cumsum() - sizes, sizes)
        node = np.repeat(first[:-1], sizes) + offset
        room = np.repeat(sizes, sizes) - offset
        sorted_digests, entries, present = self.index
        digests, found = np.zeros(len(codes), np.uint64), []
        covered = np.zeros(len(codes), bool)
        for size in range(1, max(map(len, self.texts), default=1) + 1):
            ends = np.arange(len(codes) - size + 1)
            digests = digests[: len(ends)] * HASH_FACTOR + codes[size - 1 :] + np.uint64(1)
            maybe = np.flatnonzero(present[digests >> np.uint64(44)] & (room[: len(ends)] >= size))
            at = np.minimum(np.searchsorted(sorted_digests, digests[maybe]), len(entries) - 1)
            real = sorted_digests[at] == digests[maybe]
            found.append((maybe[real], np.full(real.sum(), size), entries[at[real]]))
            if size == 1:
                covered[maybe[real]] = True
        bare = np.flatnonzero(~covered)
        found.append((bare, np.ones(len(bare), np.int64), np.full(len(bare), len(self.texts) + 1)))
        start, size, entry = map(np.concatenate, zip(*found))
        key = offset[start] * 256 + size
        order = np.argsort(key, kind="stable")
        start, size, entry, key = node[start[order]], size[order], entry[order], key[order]
        groups = np.flatnonzero(np.diff(key, prepend=-1, append=-1)).tolist() if len(key) else [0]
        return first, start, start + size, entry, groups

    def word_logs(self, words: list[str]) -> np.ndarray:
        """The log probability of each word over all its cuts."""
        first, start, end, entry, groups = self.edges(words)
        return _paths(first[:-1], first[-1], start, end, self.logs[entry], groups)[first[1:] - 1]

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each entry is used in the words, each ``counts`` times."""
        first, start, end, entry, groups = self.edges(words)
        logs = self.logs[entry]
        before = _paths(first[:-1], first[-1], start, end, logs, groups)
        after = _paths(first[1:] - 1, first[-1], end, start, logs, groups, backwards=True)
        word = np.searchsorted(first, start, side="right") - 1
        share = np.exp(before[start] + logs + after[end] - before[first[1:] - 1][word])
        return np.bincount(entry, share * counts[word], len(self.logs))


def _paths(roots, nodes, sources, targets, logs, groups, backwards=False) -> np.ndarray:
    """The log of the summed weight of all paths from a root to each node."""
    total = np.full(nodes, -np.inf)
    total[roots] = 0.0
    spans = list(zip(groups, groups[1:]))
    for a, b in reversed(spans) if backwards else spans:
        if b - a < 4:  # long words stand alone, where single steps are faster
            for k in range(a, b):
                x, y = float(total[targets[k]]), float(total[sources[k]] + logs[k])
                high, low = (x, y) if x > y else (y, x)
                total[targets[k]] = high + math.log1p(math.exp(low - high)) if high > -math.inf else high
        else:
            goal = targets[a:b]
            total[goal] = np.logaddexp(total[goal], total[sources[a:b]] + logs[a:b])
    return total


def vocabulary(path: str) -> Subwords:
    """Subwords of a tokenizer file. The scores of a byte-pair vocabulary are ranks,
    of which the first probabilities are taken to be the inverse."""
    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
    scores = np.array([model.get_score(i) for i in ids])
    weights = 1 / (10 + scores.max() - scores)
    weights = np.append(weights, [weights.max(), weights.min()])
    return Subwords([model.id_to_piece(i) for i in ids], _with_unknown(np.log(weights / weights.sum())))


def _with_unknown(logs: np.ndarray) -> np.ndarray:
    """Shares the last entry's probability out among all characters."""
    logs[-1] -= math.log(CODE_POINTS)
    return logs


def words_of(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space, with A-Z in lower case; some are empty."""
    # Arrow's ascii_lower misreads slices of an array; the words of a split are none.
    cut = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    return pa.ListArray.from_arrays(cut.offsets, pc.ascii_lower(cut.values))


def held_out(doc_id: Column) -> Column:
    """True for the seventh of all documents that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def _count_words(docs: DataFrame) -> DataFrame:
    """word and count in training documents, for the words of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for learned in (True, False):
                own = words_of(batch["text"].filter(pc.equal(batch["learned"], learned)))
                seen = pc.value_counts(own.values)
                counts = seen.field("counts") if learned else pa.array(np.zeros(len(seen), np.int64))
                yield pa.record_batch({"word": seen.field("values").cast(pa.string()), "count": counts})

    rows = docs.select((~held_out(F.col("doc_id"))).alias("learned"), "text")
    return rows.mapInArrow(run, "word string, count long").where("word != ''").groupBy("word").agg(F.sum("count").alias("count"))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, with about ``LATTICE_CHARS`` characters of words at once."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends, start, done = pc.utf8_length(batch["word"]).to_numpy().cumsum(dtype=np.int64), 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + LATTICE_CHARS - size, side="right")))
            held.append(batch.slice(start, stop - start))
            size, start, done = size + int(ends[stop - 1]) - done, stop, int(ends[stop - 1])
            if size >= LATTICE_CHARS or start < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def fit(words: DataFrame, n_documents: int, subwords: Subwords, rounds: int = 2) -> Subwords:
    """Fits subword probabilities to counted words and ``n_documents`` end marks."""
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(subwords)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.logs))
            for table in _gathered(batches):
                total += shared.value.expected(table["word"].to_pylist(), table["count"].to_numpy())
            used = np.flatnonzero(total)
            yield pa.record_batch({"entry": pa.array(used, pa.int64()), "uses": pa.array(total[used])})

        uses = words.where("count > 0").mapInArrow(run, "entry long, uses double").groupBy("entry").agg(F.sum("uses").alias("uses"))
        counts = np.full(len(subwords.logs), SMOOTHING)
        for row in uses.collect():  # at most one row per subword
            counts[row.entry] += row.uses
        counts[-2] += n_documents
        subwords = Subwords(subwords.texts, _with_unknown(np.log(counts / counts.sum())))
    return subwords


def _scored(words: DataFrame, subwords: Subwords) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(subwords)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            logs = shared.value.word_logs(table["word"].to_pylist()) / math.log(10)
            for batch in table.append_column("log", pa.array(logs)).to_batches(max_chunksize=10_000):
                yield batch

    return words.mapInArrow(run, "word string, count long, log double")


def _frequent(words: DataFrame, most: int) -> pa.Table:
    """The words above a count that at most ``most`` words reach."""
    level = F.floor(F.log2("count") * 8)
    sizes = words.where("count > 0").groupBy(level.alias("level")).count().collect()  # a few hundred levels
    total, lowest = 0, math.inf
    for row in sorted(sizes, reverse=True):
        total += row["count"]
        if total > most:
            break
        lowest = row.level
    return words.where((F.col("count") > 0) & (level >= lowest)).toArrow()


def score(docs: DataFrame, vocabulary_file: str, rounds: int = 2, frequent_words: int = 200_000) -> DataFrame:
    """The probability of each document, next to that of a smoothed word model.

    Reads ``doc_id`` and ``text``. Returns one row per input row: doc_id, held_out,
    n_tokens (words and an end), n_known (those in training documents),
    train_tokens, base_score (words counted with one added) and score; both scores
    are log10 probabilities. A null or empty text is an end alone. Repeated rows are
    repeated, and each counts in training. An empty table gives no rows.

    The ``frequent_words`` most frequent words are looked up where the documents
    are; occurrences of all other words are joined with the table of words.
    """
    spark = docs.sparkSession
    counted = write_scratch(_count_words(docs), "word-counts")
    n_documents = docs.where(~held_out(F.col("doc_id"))).count()
    learned = counted.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = learned[0] + n_documents, learned[1] + (n_documents > 0)
    subwords = fit(counted, n_documents, vocabulary(vocabulary_file), rounds)
    words = write_scratch(_scored(counted, subwords), "word-scores")
    shared = spark.sparkContext.broadcast(Frequent(_frequent(words, frequent_words)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                yield from shared.value.sums(part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    shape = f"row long, doc_id {kind}, word string, times long, n_tokens long, n_known long, base double, score double"
    sums = rows.mapInArrow(run, shape).join(words, "word", "left")
    times, count = F.col("times"), F.coalesce("count", F.lit(0))
    total = sums.groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(count > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + times * F.log10(count + 1)).alias("base"),
        F.sum(F.col("score") + times * F.coalesce("log", F.lit(0.0))).alias("score"),
    )
    end_known = int(n_documents > 0)
    end_base, end_score = math.log10(n_documents + 1), float(subwords.logs[-2]) / math.log(10)
    return total.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + end_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end_base - (F.col("n_tokens") + 1) * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        (F.col("score") + end_score).alias("score"),
    )


class Frequent:
    """Counts and scores of frequent words, looked up by batch."""

    def __init__(self, words: pa.Table):
        self.words = words.combine_chunks()

    def __getstate__(self) -> dict:
        return {"words": self.words}

    @cached_property
    def places(self) -> dict[str, int]:
        return {word: k for k, word in enumerate(self.words["word"].to_pylist())}

    @cached_property
    def values(self) -> tuple[np.ndarray, np.ndarray]:
        return np.append(np.log10(self.words["count"].to_numpy() + 1), 0), np.append(self.words["log"].to_numpy(), 0)

    def sums(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Per document a row with the sums over its frequent words, then a row for
        each other word of a document. The former have a word with a space in it,
        which no document has."""
        own = words_of(batch["text"])
        row = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
        coded = own.values.dictionary_encode()
        distinct, chosen = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        place = np.fromiter((self.places.get(x, -1) for x in distinct), np.int64, len(distinct))[chosen]
        real = np.array([x != "" for x in distinct], bool)[chosen]
        known, base, log = place >= 0, *(x[place] for x in self.values)
        rows = len(own)
        sums = [np.bincount(row, x, rows) for x in (real, known, base, log)]
        labels = [f" {x}" for x in batch["row"].to_pylist()]
        yield self._rows(batch, np.arange(rows), labels, np.zeros(rows), *sums)
        rare = np.flatnonzero(real & ~known)
        pairs, times = np.unique(row[rare] * len(distinct) + chosen[rare], return_counts=True)
        texts = coded.dictionary.take(pa.array(pairs % max(1, len(distinct))))
        yield self._rows(batch, pairs // max(1, len(distinct)), texts, times, *np.zeros((4, len(pairs))))

    @staticmethod
    def _rows(batch: pa.RecordBatch, rows: np.ndarray, words, *columns: np.ndarray) -> pa.RecordBatch:
        at = pa.array(rows, pa.int64())
        words = pa.array(words, pa.string()) if isinstance(words, list) else words.cast(pa.string())
        values = [pa.array(x.astype(np.int64)) for x in columns[:3]] + [pa.array(x, pa.float64()) for x in columns[3:]]
        names = ["row", "doc_id", "word", "times", "n_tokens", "n_known", "base", "score"]
        return pa.record_batch([batch["row"].take(at), batch["doc_id"].take(at), words, *values], names)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all texts in ``documents``."""
    return score(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
