"""Groups spelling variants: words that differ by one letter.

One letter more, less or other changes how often each letter occurs in a word by one
more at one place and one less at another, at most. So words are kept in a trie of
letter counts: letters are dealt to a few groups, and each level of the trie is the
count of one group. A search goes down the trie with a budget of one surplus and one
deficit. The words in the leaves that it reaches are compared letter by letter.

The top levels of the trie are spread over the cluster. Each word is sent to the
branches that its budget reaches, and searches the branch there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseflow.llm.batches import slices
from leaseflow.session import write_scratch

#: Distinct words that a task counts before it hands the counts on.
COUNTED_WORDS = 300_000
#: Groups of letters: the levels of the trie.
GROUPS = 12
#: Words in a branch that one task searches, on average.
BRANCH_WORDS = 5_000
#: Pairs of words and nodes that are followed at once.
BLOCK = 1 << 18
#: Longer words are compared one by one.
WIDTH = 40

#: Latin-1 letters in lower case from A to Z, and a space for all other characters.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 192 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def latin_words(text: str) -> bytes:
    """A byte for each character of the text: Latin letters, with A to Z in lower case,
    and spaces."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def count_words(docs: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """word and n: how often each word occurs in all texts.

    Reads ``text``; null has no words. A word is a run of Latin letters, A to Z in lower
    case; those of fewer ``letters``, or found fewer than ``least`` times, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            kept = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= letters]
            counts.clear()
            words, ns = zip(*kept) if kept else ((), ())
            return pa.record_batch([pa.array(words, pa.string()), pa.array(ns, pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                counts.update(latin_words(text or "").split())
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_groups(words: DataFrame) -> np.ndarray:
    """The group of each Latin-1 letter, so that groups occur about equally often."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    loads, groups = [0] * GROUPS, np.zeros(256, np.int64)
    # At most one row per Latin-1 letter.
    for letter, n in sorted(letters.where("letter <> ''").collect(), key=lambda r: (-r["count"], r["letter"])):
        groups[ord(letter)] = group = loads.index(min(loads))
        loads[group] += n
    return groups


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words in a row, and how many each word has."""
    raw = "".join(words.to_pylist()).encode("latin-1")
    return np.frombuffer(raw, np.uint8), np.asarray(pc.utf8_length(words)).astype(np.int64)


def letter_counts(words: pa.Array, groups: np.ndarray) -> np.ndarray:
    """How many letters of each group a word has: a row per word."""
    letters, lengths = _letters(words)
    cells = np.repeat(np.arange(len(words)), lengths) * GROUPS + groups[letters]
    return np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


class Trie:
    """Rows of letter counts, sorted, with the children of each node by level."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        rows = counts[self.order]
        new = np.zeros(len(rows), bool)
        new[:1] = True
        starts, self.levels = np.zeros(1, np.int64), []
        for level in range(GROUPS):
            new[1:] |= rows[1:, level] != rows[:-1, level]
            below = np.flatnonzero(new)
            first = np.searchsorted(below, starts)
            self.levels.append((first, np.append(first[1:], len(below)), rows[below, level]))
            starts = below
        self.leaves = starts, np.append(starts[1:], len(rows))

    def search(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a wanted row and a row of the trie that has at most one letter more
        in one group and one less in another, and isn't shorter."""
        every = np.arange(len(wanted))
        stack = [(0, every, np.zeros_like(every), np.zeros_like(every), np.zeros_like(every))]
        while stack:
            level, query, node, more, less = stack.pop()
            if len(query) > BLOCK:
                cut = len(query) // 2
                stack += [(level, *(x[part] for x in (query, node, more, less))) for part in (slice(cut), slice(cut, None))]
                continue
            first, last, values = self.levels[level] if level < GROUPS else (*self.leaves, None)
            sizes = last[node] - first[node]
            own = np.repeat(np.arange(len(query)), sizes)
            child = np.arange(len(own)) - np.repeat(sizes.cumsum() - sizes, sizes) + first[node][own]
            query, more, less = query[own], more[own], less[own]
            if values is None:
                fits = less <= more
                yield query[fits], self.order[child[fits]]
                continue
            change = values[child] - wanted[query, level]
            more, less = more + np.maximum(change, 0), less + np.maximum(-change, 0)
            fits = (more <= 1) & (less <= 1)
            if fits.any():
                stack.append((level + 1, query[fits], child[fits], more[fits], less[fits]))


def one_letter_apart(one: str, other: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(one) > len(other):
        one, other = other, one
    same = next((k for k, (a, b) in enumerate(zip(one, other)) if a != b), len(one))
    return one != other and one[same + (len(one) == len(other)) :] == other[same + 1 :]


class Words:
    """Words as rows of letters, to compare many pairs at once."""

    def __init__(self, words: pa.Array):
        self.words = words
        letters, self.lengths = _letters(words)
        place = np.arange(len(letters)) - np.repeat(self.lengths.cumsum() - self.lengths, self.lengths)
        short = place < WIDTH
        self.rows = np.zeros((len(words), WIDTH + 1), np.uint8)
        self.rows[np.repeat(np.arange(len(words)), self.lengths)[short], place[short]] = letters[short]

    def near(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Which pairs are one letter apart; the other word isn't the shorter one."""
        a, b, longer = self.rows[one], self.rows[other], self.lengths[other] > self.lengths[one]
        apart = a[:, :-1] != b[:, :-1]
        # From the first difference on, a longer word continues one letter later.
        later = (a[:, :-1] != b[:, 1:]) & (np.arange(WIDTH) < self.lengths[one][:, None])
        first = np.where(apart.any(1), apart.argmax(1), WIDTH)
        last = np.where(later.any(1), WIDTH - 1 - later[:, ::-1].argmax(1), -1)
        near = np.where(longer, last < first, apart.sum(1) == 1)
        for k in np.flatnonzero(self.lengths[other] > WIDTH):
            near[k] = one_letter_apart(self.words[one[k]].as_py(), self.words[other[k]].as_py())
        return near


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that are one letter apart, in both directions.

    Reads word (distinct, of Latin-1 letters) and n. Returns word, near and near_n."""
    groups = letter_groups(words)
    # Each level splits a branch into about four.
    depth = min(GROUPS, max(1, math.ceil(math.log(max(1, words.count() / BRANCH_WORDS), 4))))
    steps = np.array([(0,) * depth, *(_step(depth, i, j) for i in range(-1, depth) for j in range(-1, depth) if i != j)])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            top = letter_counts(batch["word"], groups)[:, :depth]
            branches = (top[:, None] + steps).reshape(-1, depth)
            word, step = np.divmod(np.arange(len(branches)), len(steps))
            real = (branches >= 0).all(1)
            branches, word, step = branches[real], pa.array(word[real]), step[real]
            ends = pa.array(np.arange(len(branches) + 1) * depth, pa.int32())
            branch = pa.ListArray.from_arrays(ends, pa.array(branches.ravel(), pa.int32()))
            yield pa.record_batch([branch, pa.array(step == 0), batch["word"].take(word), batch["n"].take(word)], ["branch", "stored", "word", "n"])

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("word", "ascending")]).combine_chunks()
        text, stored = table["word"].combine_chunks(), np.flatnonzero(table["stored"].to_numpy())
        found = [np.zeros((2, 0), np.int64)]
        if len(stored):
            counts, words = letter_counts(text, groups), Words(text)
            for one, other in Trie(counts[stored]).search(counts):
                other = stored[other]
                # Of two words of one length, the first finds the second.
                once = (words.lengths[one] < words.lengths[other]) | (one < other)
                one, other = one[once], other[once]
                for start in range(0, len(one), BLOCK):
                    a, b = one[start : start + BLOCK], other[start : start + BLOCK]
                    near = words.near(a, b)
                    found.append(np.array([a[near], b[near]]))
        one, other = np.concatenate(found, axis=1)
        word, near = pa.array(np.append(one, other)), pa.array(np.append(other, one))
        return pa.table({"word": text.take(word), "near": text.take(near), "near_n": table["n"].combine_chunks().take(near)})

    sent = words.select("word", "n").mapInArrow(send, "branch array<int>, stored boolean, word string, n long")
    return sent.groupBy("branch").applyInArrow(search, "word string, near string, near_n long")


def _step(depth: int, more: int, less: int) -> tuple[int, ...]:
    """One letter more in one group and one less in another; -1 stands for a group below."""
    return tuple((k == more) - (k == less) for k in range(depth))


def _roots(forms: DataFrame) -> DataFrame:
    """Follows each word's form to the last: word and root.

    Each form is twice as frequent as its word, so that there are no circles and chains
    are short. Each round doubles the steps taken."""
    ways = write_scratch(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = write_scratch(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        if ways.where("next is not null").isEmpty():
            return ways.select("word", "root")
        ways = ways.drop("next")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word with the more frequent word that it is a variant of.

    Reads word and n, as ``count_words`` gives them. ``form`` is the most frequent of
    the words one letter apart (ties: the first in code-point order), if it is
    ``ratio`` (2 or more) times as frequent as the word; else null. ``root`` is the last
    of the forms that follow from it, or the word itself. Also returns n, n_near (words one
    letter apart) and form_n. An empty table gives no rows.
    """
    words = write_scratch(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    found = write_scratch(found, "near-words")
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

