"""Ingest, export and refresh jobs: idempotence, quarantine and round trips."""

import datetime as dt
import json
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow.operators import reports
from leaseflow.plans import catalog, jobs
from leaseflow.sources import exports, ingest, schemas
from leaseflow.sources.tables import RegistryTables

import oracle

UTC = dt.timezone.utc


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="leaseflow-jobs-")


def test_ingest_quarantines_bad_rows(spark, workdir):
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    good_ctrl, bad_ctrl, v5_ctrl = b"\x01" * 20, b"\x02" * 20, b"\x05" * 20
    controllers = spark.createDataFrame(
        [(good_ctrl, 2, "label", False, ts, None), (v5_ctrl, 5, "labelhash", True, ts, None)],
        schemas.REGISTRAR_CONTROLLERS,
    )
    later = Decimal(int(ts.timestamp()) + 86400 * 365)
    earlier = Decimal(int(ts.timestamp()) - 10)

    def row(tx, ctrl, expires):
        return (tx, ctrl, b"w" * 20, 0, ts, 1, "name", b"l" * 32, b"o" * 20, Decimal(10**16), expires)

    # Logs made up for the test, some deliberately broken.
    legacy = spark.createDataFrame(
        [
            row(b"a" * 32, good_ctrl, later),
            row(b"a" * 32, good_ctrl, later),  # an exact repeat
            row(b"b" * 32, bad_ctrl, later),  # unknown controller
            row(b"c" * 32, v5_ctrl, later),  # version 5 in the legacy table
            row(b"d" * 32, good_ctrl, earlier),  # expiry before the block time
        ],
        schemas.REGISTERED_LEGACY,
    )

    def empty(name):
        return spark.createDataFrame([], schemas.schema_of(name))

    tables = RegistryTables(
        legacy, empty("registered_v4"), empty("registered_v5"), empty("renewed_legacy"),
        empty("renewed_v5"), controllers, empty("renewed_v4_curated"), empty("token_prices"),
        empty("ledger_entries"), empty("expiry_snapshot"),
    )
    out = ingest.registry_event_ingest(tables, workdir)
    assert [bytes(r.evt_tx_hash) for r in out.collect()] == [b"a" * 32]
    reasons = {
        bytes(r.evt_tx_hash): r.reason
        for r in spark.read.parquet(os.path.join(workdir, "quarantine")).collect()
    }
    assert reasons == {
        b"b" * 32: "unknown_controller",
        b"c" * 32: "version_mismatch",
        b"d" * 32: "non_positive_term",
    }
    again = ingest.registry_event_ingest(tables, workdir)
    assert again.count() == 1


def test_ingest_rerun_gives_same_table(spark, tiny, workdir):
    t = RegistryTables.load(spark, tiny)
    first = sorted(map(tuple, ingest.registry_event_ingest(t, workdir).collect()))
    second = sorted(map(tuple, ingest.registry_event_ingest(t, workdir).collect()))
    assert first == second
    assert 0 < len(first) <= catalog.unify_events(spark, tiny).count()


def test_metrics_refresh_resumes_and_follows_its_input(spark, tiny, odd_dir, workdir):
    as_of = dt.datetime(2026, 7, 1, tzinfo=UTC)
    full = {r.metric: r.row_count for r in jobs.metrics_refresh(spark, tiny, workdir, as_of).collect()}
    assert set(full) == set(jobs.REFRESH_METRICS)
    for metric in jobs.REFRESH_METRICS:
        stored = jobs.read_metric(spark, workdir, metric, as_of)
        assert {r.as_of for r in stored.select("as_of").collect()} <= {dt.datetime(2026, 7, 1)}
        want = getattr(catalog, metric)(spark, tiny)
        assert sorted(map(str, stored.drop("as_of").collect())) == sorted(map(str, want.collect())), metric
    # A stop part-way: one result was never finished.
    folder = jobs.metric_path(workdir, "premium_proportion", as_of)
    shutil.rmtree(folder)
    with pytest.raises(FileNotFoundError):
        jobs.read_metric(spark, workdir, "premium_proportion", as_of)
    kept = jobs.read_metric(spark, workdir, "actions_per_month", as_of).inputFiles()
    again = {r.metric: r.row_count for r in jobs.metrics_refresh(spark, tiny, workdir, as_of).collect()}
    assert again == full
    assert jobs.read_metric(spark, workdir, "actions_per_month", as_of).inputFiles() == kept
    jobs.metrics_refresh(spark, odd_dir, workdir, as_of)
    stored = jobs.read_metric(spark, workdir, "ledger_revenue_per_month", as_of).drop("as_of")
    assert sorted(stored.collect()) == sorted(catalog.ledger_revenue_per_month(spark, odd_dir).collect())


def test_envelope_round_trip_keeps_rows_and_types(spark, tiny, workdir):
    df = catalog.actions_per_month(spark, tiny)
    path = os.path.join(workdir, "actions")
    exports.write_result_envelope(df, path)
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    doc = json.loads(open(os.path.join(path, files[0])).read())
    assert doc["result"]["metadata"]["column_names"] == ["month", "category", "actions"]
    assert doc["result"]["metadata"]["row_count"] == df.count()
    assert doc["result"]["rows"][0]["month"].endswith(" UTC")
    back = exports.read_result_envelopes(spark, path, df.schema)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    assert sorted(back.collect()) == sorted(df.collect())


def test_large_result_is_split_into_bounded_envelopes(spark, tiny, workdir):
    df = catalog.actions_per_month(spark, tiny)
    n = df.count()
    path = os.path.join(workdir, "actions_split")
    shares = exports.write_result_envelope(df, path, rows_per_envelope=4)
    assert shares == -(-n // 4) and shares > 1
    docs = []
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".json"):
                docs.append(json.loads(open(os.path.join(root, f)).read()))
    assert len(docs) == shares
    assert all(d["result"]["metadata"]["row_count"] <= 4 for d in docs)
    assert sum(d["result"]["metadata"]["row_count"] for d in docs) == n
    assert {d["result"]["metadata"]["total_row_count"] for d in docs} == {n}
    back = exports.read_result_envelopes(spark, path, df.schema)
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())


def test_envelope_reader_copes_with_quirks(spark, workdir):
    # A hand-written envelope: keys out of order, a quoted rate, a count
    # written as a whole double and a month as text.
    doc = {
        "query_id": 7,
        "state": "QUERY_STATE_COMPLETED",
        "result": {
            "metadata": {"column_names": ["expiry_month", "terms_expiring", "renewal_rate_pct"], "row_count": 1},
            "rows": [{"renewal_rate_pct": "12.50", "terms_expiring": 8.0, "expiry_month": "2021-03-01 00:00:00.000 UTC"}],
        },
    }
    path = os.path.join(workdir, "quirky")
    os.makedirs(path)
    with open(os.path.join(path, "part.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    schema = T.StructType(
        [
            T.StructField("renewal_rate_pct", T.DoubleType()),
            T.StructField("expiry_month", T.TimestampType()),
            T.StructField("terms_expiring", T.LongType()),
        ]
    )
    got = exports.read_result_envelopes(spark, path, schema)
    assert got.columns == ["expiry_month", "terms_expiring", "renewal_rate_pct"]
    row = got.first()
    assert row.expiry_month == dt.datetime(2021, 3, 1)
    assert row.terms_expiring == 8 and row.renewal_rate_pct == 12.5


def test_upsert_is_idempotent(spark, tiny, workdir):
    t = RegistryTables.load(spark, tiny)
    from leaseflow.operators import events as ev

    log = ev.unify_events(t)
    cut = F.col("event_time") < F.lit("2023-01-01").cast("timestamp")
    path = os.path.join(workdir, "log")
    ingest.write_event_table(log.where(cut), path)
    stored = set(spark.read.parquet(path).inputFiles())
    batch = ev.union_layouts(t)
    once = ingest.upsert_event_log(batch, path)
    assert stored < set(once.inputFiles())
    assert once.count() == log.count() and once.exceptAll(log).count() == 0
    # The same logs sent again, as they are or with another time, are no new logs.
    moved = batch.withColumn("event_time", F.col("event_time") + F.expr("INTERVAL 40 DAYS"))
    for again in (batch, moved):
        assert ingest.upsert_event_log(again, path).exceptAll(log).count() == 0
        assert ingest.read_event_table(spark, path).count() == log.count()


def test_ledger_sums_are_rounded_half_up_to_eight_decimals(spark):
    lines = [("0.000000014", "0.000000001"), ("-1.5", "1.000000004")]
    rows = spark.createDataFrame(lines, "amount string, token_amount string").selectExpr(
        "timestamp '2024-03-05' AS period",
        "'REV' AS ledger",
        "3211 AS account",
        "CAST(amount AS decimal(28,8)) AS amount",
        "CAST(token_amount AS decimal(38,18)) AS token_amount",
    )
    got = ingest.ledger_monthly(rows).first()
    assert got.token_amount_sum == Decimal("1.00000001")
    assert (got.positive_usd, got.negative_usd) == (Decimal("0.00000001"), Decimal("-1.5"))


def test_stored_reports_equal_their_queries(spark, sf001, workdir):
    built = jobs.write_chart_reports(spark, sf001, workdir).collect()
    assert len(built) == 11
    for row in built:
        stored = spark.read.parquet(os.path.join(workdir, "reports", row.report))
        sql = getattr(reports, f"{row.report.upper()}_SQL")
        assert stored.count() == row.rows and oracle.compare(stored, sf001, sql, {"average_usd": 0.01, "total_usd": 0.01}) == [], row.report
