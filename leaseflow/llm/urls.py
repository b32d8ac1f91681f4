"""Judges urls by a list of rules for hosts and paths.

A rule allows or blocks a host with all its subdomains, below a path prefix. The
longest rule that fits decides. Rules are kept as a sorted array of 64-bit digests
in a file that each worker process maps into memory, so that even a very long
list costs a process no heap. Urls are cut into the rules they could match, all
digests of a batch are probed by one binary search, and the stored text of each
hit is compared, so that two texts with the same digest are told apart.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

#: Host, path prefix and verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
RULE_SCHEMA = "host string, path string, verdict string"


def _mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a file that has no name and goes with the process."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Rules:
    """A block of rules by their digests; mapped once per worker process."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        """``rules``: host, path and verdict; of repeated ones, block wins."""
        merged = {}
        for host, path, verdict in rules:
            merged[host + path] = min(verdict == "allow", merged.get(host + path, True))
        texts = sorted((xxh64_intdigest(text), text.encode(), allow) for text, allow in merged.items())
        self.raw = (
            np.array([x[0] for x in texts], np.uint64),
            np.cumsum([0, *[len(x[1]) for x in texts]]),
            np.frombuffer(b"".join(x[1] for x in texts), np.uint8),
            np.array([x[2] for x in texts], bool),
        )
        self.path_sizes = sorted({len(path) for _, path, _ in rules})

    def __getstate__(self) -> dict:
        return {"raw": self.raw, "path_sizes": self.path_sizes}

    @cached_property
    def table(self) -> tuple[np.ndarray, ...]:
        table = tuple(map(_mapped, self.raw))
        self.raw = ()
        return table

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text: whether it is a rule, and whether that rule allows."""
        digests, starts, stored, allows = self.table
        keys = np.fromiter(map(xxh64_intdigest, texts), np.uint64, len(texts))
        at = np.searchsorted(digests, keys)
        is_rule, allowed = np.zeros(len(texts), bool), np.zeros(len(texts), bool)
        for k in np.flatnonzero(digests[np.minimum(at, len(digests) - 1)] == keys).tolist() if len(digests) else ():
            text = texts[k].encode()
            for entry in range(at[k], len(digests)):  # equal digests lie side by side
                if digests[entry] != keys[k]:
                    break
                if stored[starts[entry] : starts[entry + 1]].tobytes() == text:
                    is_rule[k], allowed[k] = True, allows[entry]
        return is_rule, allowed


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _candidates(host: str, path: str, path_sizes: list[int]) -> Iterator[str]:
    """All rules that would fit, the longest host first."""
    labels = host.split(".")
    for k in range(len(labels)):
        for size in path_sizes:
            if size <= len(path):
                yield ".".join(labels[k:]) + path[:size]


def _blocks(rules: DataFrame, block_rules: int) -> Iterator[list[tuple]]:
    block = []
    for row in rules.select("host", "path", "verdict").where("host is not null and verdict is not null").toLocalIterator():
        block.append((row.host, row.path or "", row.verdict))
        if len(block) == block_rules:
            yield block
            block = []
    if block:
        yield block


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", block_rules: int = 1_000_000) -> DataFrame:
    """``pages`` with host, path, rule and verdict for each ``url``.

    ``rules`` has host, path and verdict (allow or block). The list is sent in
    blocks of ``block_rules``. The longest fitting rule decides, the one with the
    longer host among equally long ones, and block if a rule is given both ways.
    Without one, ``rule`` is null and the verdict is ``default``. A null url, or
    one without ``://``, has an empty host and path and fits no rule. Columns of
    these names are replaced; rows are never dropped.
    """
    context = pages.sparkSession.sparkContext
    blocks = [context.broadcast(Rules(block)) for block in _blocks(rules, block_rules)]
    shape = T.StructType([T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])

    @F.arrow_udf(shape)
    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best = [(0, 0, None, default)] * len(hosts)
        for block in blocks:
            fits = [
                (row, text, len(text))
                for row, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist()))
                if host
                for text in _candidates(host, path, block.value.path_sizes)
            ]
            is_rule, allowed = block.value.find([x[1] for x in fits])
            for k in np.flatnonzero(is_rule).tolist():
                row, text, size = fits[k]
                # A slash starts a path, so what stands before it is the host.
                found = (size, len(text.partition("/")[0]), text, "allow" if allowed[k] else "block")
                if found[:2] > best[row][:2] or found[:3] == best[row][:3] and found[3] == "block":
                    best[row] = found
        return pa.array([{"rule": x[2], "verdict": x[3]} for x in best], pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    parsed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    verdict = decide("host", "path")
    return parsed.withColumn("verdict", verdict).withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")})


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which urls of ``pages`` may be used."""
    judged = judge(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), spark.createDataFrame(RULES, RULE_SCHEMA))
    return judged.select("page_id", "host", "path", "rule", "verdict")
