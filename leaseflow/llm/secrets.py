"""Finds credentials in texts, also those that only show by their company.

Assigned passwords and tokens, cloud access keys and long hex strings are
reported wherever they are. Other parts of a credential are weak: a login name, a
random-looking string or the url of a service means little alone. Each part has a
scope, the code points within reach of its ends, and an interval join over the parts
of a document tells which roles meet there. A weak identifier needs a secret in its
scope, a weak secret needs an identifier, and an endpoint needs both.

Everything runs in Spark's own functions. No pairs of parts are made: the join only
asks where the last part of a role before a position ends and the next one starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaseflow.llm.batches import documents, text_key

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"


@dataclass(frozen=True)
class Part:
    """A pattern for one kind of part. Matches whose group ``value`` is shorter than
    ``least`` code points don't count."""

    kind: str
    role: str
    weak: bool
    pattern: str
    value: int = 0
    least: int = 1


PARTS = (
    Part(
        "assign",
        SECRET,
        False,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Part("access", IDENTIFIER, False, r"AKIA[A-Z0-9]{16,}"),
    Part("hex", SECRET, False, r"[0-9a-f]{24,}"),
    Part(
        "login",
        IDENTIFIER,
        True,
        r"""(?i)(user_?name|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""",
        2,
        3,
    ),
    # Capitals, small letters and digits mixed, as in a random key.
    Part(
        "random",
        SECRET,
        True,
        r"(?<![A-Za-z0-9+/])(?=[A-Z+/0-9]*[a-z])(?=[a-z+/0-9]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}",
    ),
    Part("endpoint", ENDPOINT, True, r"""(?i)(https?|jdbc:[a-z]+|ftp|ssh|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""),
)


def _matches(part: Part, number: int, text: Column) -> Column:
    """Each match with the length of the text since the one before."""
    pattern = F.lit(part.pattern)
    gaps = F.transform(F.split(text, part.pattern), lambda x: F.length(x))
    found = F.transform(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda x: F.struct(F.length(x).alias("size"), (F.length(F.regexp_extract(x, part.pattern, part.value)) >= part.least).alias("counts")),
    )
    rows = F.zip_with(
        F.slice(gaps, 1, F.size(found)), found, lambda gap, x: F.struct(gap.alias("gap"), x["size"].alias("size"), x["counts"].alias("counts"))
    )
    return F.when(text.rlike(part.pattern), F.struct(F.lit(number).alias("number"), rows.alias("found")))


def find_secrets(docs: DataFrame, reach: int = 500) -> DataFrame:
    """The credentials in each text.

    Reads ``doc_id`` and ``text``. Returns one row per span: doc_id, digest (of the
    text), number (the kind's place in ``PARTS``), kind, start and stop, in code
    points with the end exclusive. Parts belong together if at most ``reach`` code
    points lie between them. Matches of one kind don't overlap; those of
    different kinds may. Texts without credentials, and null ones, have no rows.
    Rows with equal doc_id and text are one document.
    """
    source = docs.select("doc_id", text_key(F.col("text")).alias("digest"), "text")
    kinds = F.array_compact(F.array(*[_matches(part, number, F.col("text")) for number, part in enumerate(PARTS)]))
    found = source.where(F.col("text").isNotNull()).select("doc_id", "digest", F.explode(kinds).alias("kind"))
    steps = found.select("doc_id", "digest", "kind.number", F.posexplode("kind.found").alias("at", "step")).distinct()
    so_far = Window.partitionBy("doc_id", "digest", "number").orderBy("at")
    stop = F.sum(F.col("step.gap") + F.col("step.size")).over(so_far)
    spans = steps.select("doc_id", "digest", "number", "step", stop.alias("stop")).where("step.counts")

    def of_part(value) -> Column:
        return F.element_at(F.array(*[F.lit(value(part)) for part in PARTS]), F.col("number") + 1)

    spans = spans.select(
        "doc_id",
        "digest",
        "number",
        of_part(lambda part: part.kind).alias("kind"),
        of_part(lambda part: part.role).alias("role"),
        of_part(lambda part: part.weak).alias("weak"),
        (F.col("stop") - F.col("step.size")).alias("start"),
        "stop",
    )
    # Both windows grow from an end of the text, so a text with many parts takes linear time.
    parts = Window.partitionBy("doc_id", "digest")
    before = parts.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = parts.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def near(role: str) -> Column:
        last_stop = F.max(F.when(F.col("role") == role, F.col("stop"))).over(before)
        next_start = F.min(F.when(F.col("role") == role, F.col("start"))).over(after)
        return (F.col("start") - last_stop <= reach) | (next_start - F.col("stop") <= reach)

    linked = spans.withColumns({f"near_{role}": near(role) for role in (IDENTIFIER, SECRET)})
    complete = (
        ~F.col("weak")
        | (F.col("role") == IDENTIFIER) & F.col("near_secret")
        | (F.col("role") == SECRET) & F.col("near_identifier")
        | F.col("near_secret") & F.col("near_identifier")
    )
    return linked.where(complete).select("doc_id", "digest", "number", "kind", "start", "stop")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every text of ``documents``."""
    source = documents(spark, folder)
    span = F.struct("start", "number", "stop", "kind")
    per_text = find_secrets(source).groupBy("doc_id", "digest").agg(F.array_sort(F.collect_list(span)).alias("found"))
    rows = source.select(F.col("doc_id").alias("id"), text_key(F.col("text")).alias("own"))
    joined = rows.join(per_text, rows["id"].eqNullSafe(per_text["doc_id"]) & (rows["own"] == per_text["digest"]), "left")
    found = joined.select("id", F.coalesce("found", F.array().cast(per_text.schema["found"].dataType)).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = [part.kind for part in PARTS if not part.weak]
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(kind) for kind in strong],
        F.sha2(_joined(F.filter("found", lambda x: x["kind"].isin(strong))), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )
