"""Removes lines that many documents share, such as menus and licence notes.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case. Documents are exploded into hashed keys, the distinct documents of
each hash are counted, and documents that hold a frequent line are put
together again from their other lines. Only hashes, positions and flags are
shuffled for the counts; a hash is 128 bits, so that two keys never meet in
practice. Everything runs in Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseflow.llm.batches import documents, text_key
from leaseflow.session import write_scratch

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line as it is compared with others."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    mixed = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(ascii_only, F.lower(bare)).otherwise(mixed)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, counts: bool = False
) -> DataFrame:
    """The documents without lines found in at least ``min_documents`` of them.

    Lines whose key has fewer than ``min_chars`` code points always stay. The
    columns are those of ``docs``, with the new ``text``; with ``counts`` also
    n_lines (before dropping) and n_dropped, which replace columns of these names. A null or
    empty text is one empty line and stays as it is. A document counts once
    for a line it repeats, and rows that share a doc_id count as one document;
    of the rows without one, each different text counts. Repeated rows are
    repeated in the result. An empty table gives no rows.
    """
    source = docs.select("doc_id", text_key(F.col("text")).alias("digest"), "text")
    keys = source.select("doc_id", "digest", F.posexplode(_lines(F.col("text"))).alias("at", "line")).select(
        "doc_id", "digest", "at", line_key(F.col("line")).alias("key")
    )
    # The second hash starts from another seed, so the two are independent.
    hashed = keys.where(F.length("key") >= min_chars).select(
        "doc_id", "digest", "at", F.xxhash64("key").alias("low"), F.xxhash64(F.lit(1), "key").alias("high")
    )
    text_without_id = F.when(F.col("doc_id").isNull(), F.col("digest")).alias("digest")
    common = write_scratch(
        hashed.select("low", "high", F.struct("doc_id", text_without_id).alias("document"))
        .distinct()
        .groupBy("low", "high")
        .count()
        .where(F.col("count") >= min_documents)
        .select("low", "high"),
        "common-lines",
    )
    places = (
        hashed.join(common, ["low", "high"], "left_semi")
        .groupBy("doc_id", "digest")
        .agg(F.collect_set("at").alias("dropped"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("own"))
    same = rows["id"].eqNullSafe(places["doc_id"]) & (rows["own"] == places["digest"])
    joined = rows.join(places, same, "left")
    text, dropped = F.col("row.text"), F.col("dropped")
    row = F.col("row").withField("text", F.when(dropped.isNull(), text).otherwise(_without(_lines(text), dropped)))
    if counts:
        n_dropped = F.when(dropped.isNull(), 0).otherwise(F.size(dropped)).cast("long")
        row = row.withField("n_lines", F.size(_lines(text)).cast("long")).withField("n_dropped", n_dropped)
    return joined.select(row.alias("row")).select("row.*")


def _without(lines: Column, dropped: Column) -> Column:
    """The lines at other positions than the dropped ones, joined by line feeds.

    The lines stand in an array of one element, so that they are split once
    and not again for every position."""

    def rest(own: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), dropped)
        return F.array_join(F.transform(kept, lambda at: F.get(own, at)), "\n")

    return F.transform(F.array(lines), rest)[0]


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What dropping shared lines leaves of each text in ``documents``."""
    cleaned = drop_common_lines(documents(spark, folder), counts=True)
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
