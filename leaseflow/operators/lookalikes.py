"""Live names that differ by at most one edit from an older name of another holder.

Two different texts are one edit apart if they are equal but for one place (a replaced
character), or if one without a character is the other. Each such pair shares exactly
one pattern: the text with that place open, or the shorter text. So names are counted
per pattern instead of being paired, and a text that very many names use costs no more
than as many rare ones. Patterns are first made of the distinct texts alone, and names
are only brought to those that two texts share.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import lit_ts
from leaseflow.operators.holders import running_total
from leaseflow.session import write_scratch
from leaseflow.sources.tables import RegistryTables

PATTERN = ["pattern1", "pattern2"]


def name_texts(tables: RegistryTables) -> DataFrame:
    """The text of each name: the first in byte order, if its logs differ."""
    logs = [
        df.select(F.col("labelhash" if "labelhash" in df.columns else "label").alias("name_id"), "name")
        for df in tables.event_tables().values()
    ]
    texts = reduce(DataFrame.unionByName, logs).where("name is not null")
    return texts.groupBy("name_id").agg(F.min("name").alias("name"))


def live_holdings(periods: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Names with a live lease and a holder at ``as_of``."""
    now = lit_ts(as_of)
    live = (F.col("held_from") <= now) & (now < F.col("held_until")) & (F.col("end_time") > now)
    return periods.where(live).select("name_id", "holder", "held_from")


def _with_shared_half(texts: DataFrame) -> DataFrame:
    """Texts that have a half in common with another text.

    One edit leaves either the first or the last half of a text as it is. So this keeps
    all alike texts, and spares most long ones a row for each of their places."""

    def halves(size: Column) -> list[Column]:
        half = (size / 2).cast("int")
        return [F.xxhash64(F.lit("first"), size, F.left("name", half)), F.xxhash64(F.lit("last"), size, F.right("name", size - half))]

    size = F.length("name")
    # The longer of two texts is cut as if it had the length of the other.
    rows = texts.select("text", F.explode(F.array(*halves(size), *halves(size - 1))).alias("half"))
    shared = rows.groupBy("half").agg(F.min("text").alias("one"), F.max("text").alias("other")).where("one != other")
    return texts.join(rows.join(shared, "half").select("text").distinct(), "text")


def _patterns(texts: DataFrame) -> DataFrame:
    """A row for each pattern of each text that an alike text has too.

    ``side`` tells which rows of a pattern are alike: for an open place all of them, for
    a missing character those with the other side."""
    size = F.length("name")
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    without = lambda place: F.concat(F.substr("name", F.lit(1), place - 1), F.substr("name", place + 1, size))

    def row(kind: str, place: Column, text: Column, side: int, wanted: int) -> Column:
        return F.struct(*_keys(kind, place, text), F.lit(side).alias("side"), F.lit(wanted).alias("wanted"))

    none = F.lit(0)
    rows = F.concat(
        F.array(row("missing", none, F.col("name"), 0, 1)),
        F.transform(places, lambda place: row("open", place, without(place), 0, 0)),
        F.transform(F.array_distinct(F.transform(places, without)), lambda text: row("missing", none, text, 1, 0)),
    )
    # Texts are distinct here, so that a pattern has no more rows than there are characters to put in its place.
    same = Window.partitionBy(*PATTERN)
    party = F.when(F.col("side") == F.col("wanted"), F.col("text")).otherwise(F.col("side"))
    found = texts.select("text", F.inline(rows)).withColumn("party", party)
    found = found.withColumns({"one": F.min("party").over(same), "other": F.max("party").over(same)})
    return found.where("one != other").drop("party", "one", "other")


def _keys(kind: str, *parts: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed + kind), *parts).alias(key) for seed, key in zip("ab", PATTERN)]


def _numbered(names: DataFrame) -> DataFrame:
    """Names with numbers in place of long values: ``number`` (the oldest first) and ``owner``."""
    names = names.select("name_id", "name", "holder", "held_from").orderBy("held_from", "name_id")
    names = write_scratch(names.withColumn("number", F.monotonically_increasing_id()), "live-names")
    return names.join(names.groupBy("holder").agg(F.min("number").alias("owner")), "holder")


def lookalike_names(names: DataFrame) -> DataFrame:
    """Names with an alike name that another holder has held for longer.

    Reads name_id, name, holder and held_from. Returns name_id, name, lookalikes (how
    many such names there are) and the one held for longest, as oldest_id and oldest_name.
    """
    names = write_scratch(_numbered(names), "numbered-names")
    texts = names.groupBy("name").agg(F.min("number").alias("text"), F.count("*").alias("names"))
    texts = write_scratch(texts, "name-texts")
    patterns = write_scratch(_patterns(_with_shared_half(texts)), "name-patterns")
    # Equal texts also meet at each of their open places, so that these are taken off again.
    places = patterns.where("side = wanted").groupBy("text").agg(F.count("*").alias("places"))
    equal = texts.where("names > 1").join(places, "text", "left").select(
        "text", *_keys("equal", F.col("text")), F.lit(0).alias("side"), F.lit(0).alias("wanted"),
        (1 - F.coalesce("places", F.lit(0))).alias("weight"),
    )
    patterns = patterns.withColumn("weight", F.lit(1).cast("long")).unionByName(equal)
    held = names.join(texts.select("name", "text"), "name").select("text", "number", "owner", "held_from")
    rows = write_scratch(patterns.join(held, "text").drop("text"), "alike-names")
    sides = {f"side{k}": (F.col("side") == k).cast("int") for k in (0, 1)}
    counted = running_total(rows, PATTERN, "held_from", sides, before=True)
    wanted = F.when(F.col("wanted") == 0, F.col("side0")).otherwise(F.col("side1"))
    counted = counted.select("*", wanted.alias("earlier")).drop(*sides)
    counted = running_total(counted, [*PATTERN, "owner"], "held_from", sides, before=True)
    alike = counted.groupBy("number").agg(F.sum(F.col("weight") * (F.col("earlier") - wanted)).alias("lookalikes"))
    alike = write_scratch(alike.where("lookalikes > 0"), "lookalikes")
    # The oldest names of two holders are enough to find one of another holder.
    oldest = rows.groupBy(*PATTERN, F.col("side").alias("wanted"), F.col("owner").alias("other")).agg(F.min("number").alias("first"))
    place = F.row_number().over(Window.partitionBy(*PATTERN, "wanted").orderBy("first"))
    oldest = oldest.withColumn("place", place).where("place <= 2")
    found = rows.select("number", "owner", *PATTERN, "wanted").join(oldest, [*PATTERN, "wanted"])
    found = found.where("owner <> other").groupBy("number").agg(F.min("first").alias("first"))
    first = names.select(F.col("number").alias("first"), F.col("name_id").alias("oldest_id"), F.col("name").alias("oldest_name"))
    return alike.join(found, "number").join(names, "number").join(first, "first").select(
        "name_id", "name", "lookalikes", "oldest_id", "oldest_name"
    )
