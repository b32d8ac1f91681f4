"""Near-duplicate documents: SimHash fingerprints linked through BK-trees.

Each text becomes 64 bits in which similar texts differ little. Fingerprints
that differ in at most ``max_bits`` bits are linked, and documents that reach
each other over links form one component.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most as
many of their eight bytes. Blanking every choice of that many bytes therefore
gives each linked pair an equal rest at least once. The distinct fingerprints
are dealt out by that rest; for two bits, a shard can hold 65,536 fingerprints
at most, whatever the corpus. Every shard becomes a BK-tree in the task that
holds it, and each fingerprint follows only the edges that can lead to
fingerprints within the radius. A shard returns links to a common
representative, never pairs, so thousands of near copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from leaseflow.llm.batches import documents, slices, text_key, utf8
from leaseflow.operators.network import connected_components
from leaseflow.session import write_scratch

HASH_SEED = 42
BITS = 64
#: Shingles hashed at once, which bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    Words are what ASCII white space separates, with A-Z in lower case. A text
    of fewer words than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    spans = zip(starts.tolist(), ends[size - 1 :].tolist())
    ones = np.zeros(BITS, np.int64)
    while chunk := [xxh64_intdigest(line[a:b], HASH_SEED) for a, b in islice(spans, CHUNK)]:
        octets = np.array(chunk, "<u8").view(np.uint8)
        ones += np.unpackbits(octets, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def representatives(values: Iterable[int], radius: int) -> dict[int, int]:
    """Links within a shard: each value's smallest relative, itself included.

    Values are relatives if steps of at most ``radius`` differing bits join
    them inside the shard. The BK-tree keeps a node's children by their
    distance to it; a search at distance d from a node needs only the children
    at distances d - radius to d + radius.
    """
    tree: dict[int, dict[int, int]] = {}
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    root = None
    for value in values:
        if value in parent:
            continue
        parent[value] = value
        stack = [] if root is None else [root]
        while stack:
            node = stack.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                a, b = top(node), top(value)
                parent[max(a, b)] = min(a, b)
            children = tree[node]
            stack += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        tree[value] = {}
        if root is None:
            root = value
            continue
        node = root
        while (distance := (node ^ value).bit_count()) in tree[node]:
            node = tree[node][distance]
        tree[node][distance] = value
    return {value: top(value) for value in parent}


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with the fingerprint ``mark`` in place of ``text``."""
    kept = docs.drop("text").schema
    names = kept.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = np.array([fingerprint(x, shingle_words) for x in utf8(batch["text"])], np.uint64)
            yield pa.record_batch({name: batch[name] for name in names} | {"mark": pa.array(marks.view(np.int64))})

    return docs.mapInArrow(run, StructType([*kept.fields, StructField("mark", LongType())]))


def _links(marks: DataFrame, max_bits: int) -> DataFrame:
    """(child, parent) rows that join all distinct fingerprints within reach."""
    octets = [0xFF << shift for shift in range(0, BITS, 8)]
    rests = [~sum(blank) for blank in combinations(octets, max_bits)]
    masks = F.array(*[F.lit(rest if rest >= -(1 << 63) else rest + (1 << 64)) for rest in rests])
    shards = (
        marks.select("mark", F.explode(masks).alias("mask"))
        .groupBy("mask", F.col("mark").bitwiseAND(F.col("mask")).alias("rest"))
        .agg(F.collect_list("mark").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [
                link
                for members in batch["members"]
                for link in representatives(np.array(members.values, np.int64).view(np.uint64).tolist(), max_bits).items()
                if link[0] != link[1]
            ]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"child": pa.array(ends[:, 0]), "parent": pa.array(ends[:, 1])})

    low, high = F.least("child", "parent"), F.greatest("child", "parent")
    return shards.mapInArrow(run, "child long, parent long").select(high.alias("child"), low.alias("parent"))


def _placed(marks: DataFrame, links: DataFrame) -> DataFrame:
    """``marks`` with each fingerprint's ``centre``, the same for a whole component."""
    stars = connected_components(links)
    joined = marks.join(stars, marks["mark"] == stars["child"], "left")
    return joined.select(*marks.columns, F.coalesce("parent", "mark").alias("centre"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document's fingerprint and component.

    Reads ``doc_id`` and ``text``; other columns don't matter. Returns one row
    per input row: doc_id, fingerprint (16 lowercase hex digits) and
    component_id, the smallest doc_id reachable over links. Null and blank
    texts have fingerprint zero and are linked like any other. Repeated rows
    are repeated in the result. A null doc_id stays null and never names a
    component unless no other row is in it. An empty table gives no rows.
    """
    marked = write_scratch(_fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    marks = marked.groupBy("mark").agg(F.min("doc_id").alias("first_id"))
    # Each fingerprint becomes many rows, which the few tasks that a grouping ends in would all write.
    spread = marks.select("mark").repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = _placed(marks, _links(spread, max_bits))
    smallest = placed.groupBy("centre").agg(F.min("first_id").alias("component_id"))
    components = write_scratch(placed.join(smallest, "centre").select("mark", "component_id"), "components")
    return marked.join(components, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: one row of each component.

    The row with the smallest doc_id stays, and one without a doc_id only if no
    other is in the component. Of different texts with that doc_id, the one with the
    smallest digest stays; of rows equal in both, any one. Columns stay as they are.
    """
    # Within a struct, null equals null.
    key = {"id": F.struct("doc_id"), "digest": text_key(F.col("text"))}
    marked = _fingerprints(docs.select("doc_id", key["digest"].alias("digest"), "text"), shingle_words)
    row_key = F.struct(F.col("doc_id").isNull().alias("last"), F.struct("doc_id").alias("id"), "digest")
    marks = write_scratch(marked.groupBy("mark").agg(F.min(row_key).alias("first")), "fingerprints")
    first = _placed(marks, _links(marks, max_bits)).groupBy("centre").agg(F.min("first").alias("first"))
    # Copies go before the join, so that a row repeated very often is never gathered in one task.
    rows = docs.select(*[value.alias(name) for name, value in key.items()], F.struct("*").alias("row"))
    return rows.dropDuplicates([*key]).join(first.select("first.id", "first.digest"), [*key], "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(documents(spark, folder))
