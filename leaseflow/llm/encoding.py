"""Token ids of many texts from a tokenizer file, with a cache of words."""

from __future__ import annotations

import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders

#: Texts are cut where a tokenizer ends a token whatever follows: before a space
#: or line feed after anything but white space, and before a punctuation mark
#: after a Latin letter or a digit. Each part then has the ids it has in the text.
WHITE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
MARK = r"([a-zA-Z0-9À-ÖØ-öø-ÿ])([.,;:!?#$%&*|])"
#: Parts that are remembered before the older ones may go, about 80 MB.
CACHED_PARTS = 400_000
#: Texts encoded at once; a word they share is looked up once.
ENCODED_ROWS = 1024
#: A token of its own between two words.
SEPARATOR = " |"


def parts(texts: pa.Array) -> pa.ListArray:
    """Each text in parts that can be encoded one by one; null has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    private = map(chr, range(0xE000, 0xF900))
    cut = next(c for c in private if not pc.any(pc.match_substring(texts, c)).as_py())
    texts = pc.replace_substring_regex(texts, MARK, rf"\1{cut}\2")
    # Where white space stands before a space or line feed, that is no place to cut.
    runs = pc.match_substring_regex(texts, f"[{WHITE}][ \\n]").to_numpy(zero_copy_only=False)
    plain, mixed = texts.filter(pa.array(~runs)), texts.filter(pa.array(runs))
    for mark in " \n":
        plain = pc.replace_substring(plain, mark, cut + mark)
    mixed = pc.replace_substring_regex(mixed, f"([^{WHITE}])([ \\n])", rf"\1{cut}\2")
    return pc.split_pattern(_restored(plain, mixed, runs), cut)


def _restored(first: pa.Array, second: pa.Array, in_second: np.ndarray) -> pa.Array:
    """Two arrays as one, in the order in which ``in_second`` has dealt them."""
    places = np.empty(len(in_second), np.int64)
    places[np.concatenate([np.flatnonzero(~in_second), np.flatnonzero(in_second)])] = np.arange(len(in_second))
    return pa.concat_arrays([first, second]).take(pa.array(places))


class Encoder:
    """Encodes texts part by part, each distinct part once while it is cached.

    For tokenizers that never join a word with the white space or punctuation
    after it, such as byte-level and word-end BPE. Names of special tokens are
    ordinary text, so that no document can inject one, unless ``special_names`` is set.
    """

    def __init__(self, path: str, special_names: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_names
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.names = [token.content for token in added if special_names or not token.special]
        self.named = False
        self.widths = self._widths()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the end of
        the last. ``end_id`` follows each text; null has that alone."""
        cut = self._cut(texts)
        coded = cut.values.dictionary_encode()
        found = self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        flat, sizes = np.frombuffer(b"".join(found), "<i4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        chosen = coded.indices.to_numpy()
        counts = sizes[chosen]
        ends = np.concatenate(([0], counts.cumsum()))
        # Where each part's ids start among the distinct ones, less where they go.
        moves = (sizes.cumsum() - sizes)[chosen] - ends[:-1]
        ids = flat[np.repeat(moves, counts) + np.arange(ends[-1])]
        bounds = ends[cut.offsets.to_numpy()]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """Each text in parts; one that holds the name of a token stays whole."""
        named = np.zeros(len(texts), bool)
        for name in self.names:
            named |= pc.fill_null(pc.match_substring(texts, name), False).to_numpy(zero_copy_only=False)
        self.named = bool(named.any())
        if not self.named:
            return parts(texts)
        whole = texts.filter(pa.array(named)).cast(pa.large_string())
        whole = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1), pa.int32()), whole)
        return _restored(parts(texts.filter(pa.array(~named))), whole, named)

    def _ids(self, wanted: list[str]) -> list[bytes]:
        """The ids of distinct parts; those of recent ones are remembered."""
        if len(self.known) + len(wanted) > CACHED_PARTS:
            self.known, self.older = {}, self.known
        found = [*map(self.known.get, wanted)]
        new = []
        for k, ids in enumerate(found):
            if ids is None:
                part = wanted[k]
                if (ids := self.older.get(part)) is None:
                    new.append(k)
                else:
                    self.known[part] = found[k] = ids
        self._learn([wanted[k] for k in new])
        for k in new:
            found[k] = self.known[wanted[k]]
        return found

    def _widths(self) -> np.ndarray | None:
        """How many bytes of text each id stands for, if it always stands for the
        same: in a byte-level vocabulary a token has one character for each byte."""
        if not isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            return None
        vocabulary = self.tokenizer.get_vocab()
        widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        widths[[*vocabulary.values()]] = [*map(len, vocabulary)]
        return widths

    def _learn(self, new: list[str]) -> None:
        """Encodes parts and remembers their ids.

        Most parts are a space and a word. They are encoded as one text, which is
        faster than many texts.
        """
        words = [x for x in new if x[:1] == " " and SEPARATOR[-1] not in x and not x[-1].isspace()]
        if self.named:
            words = [x for x in words if not any(name in x for name in self.names)]
        if words and (found := self._joined(words)):
            self.known.update(zip(words, found, strict=True))
            new = [x for x in new if x not in self.known]
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[part] = array("i", found.ids).tobytes()

    def _joined(self, words: list[str]) -> list[bytes]:
        """The ids of each word, encoded as one text; none if they can't be told apart.

        Where ids have no fixed widths, a separator stands between the words.
        """
        mark = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        if self.widths is None and len(mark) != 1:
            return []
        text = (SEPARATOR if self.widths is None else "").join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4")
        if self.widths is None:
            marks = np.flatnonzero(ids == mark[0])
            starts, ends = np.append(0, marks + 1), np.append(marks, len(ids))
        else:
            reached = self.widths[ids].cumsum()
            wanted = pc.binary_length(pa.array(words, pa.string())).to_numpy().cumsum(dtype=np.int64)
            if reached[-1] != wanted[-1] or not np.isin(wanted, reached, assume_unique=True).all():
                return []
            ends = np.searchsorted(reached, wanted) + 1
            starts = np.append(0, ends[:-1])
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist())]


@cache
def encoder(path: str, special_names: bool = False) -> Encoder:
    """The encoder of a tokenizer file, one per worker process."""
    return Encoder(path, special_names)


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
