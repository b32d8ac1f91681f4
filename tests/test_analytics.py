"""Clusters, the renewal model and approximate metrics against exact answers."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from leaseflow.functions.columns import month_of
from leaseflow.operators import activity, events, network, payments, propensity, revenue
from leaseflow.plans import catalog, jobs
from leaseflow.sources import schemas
from leaseflow.sources.tables import RegistryTables

UTC = dt.timezone.utc


def _events_from_pairs(spark, pairs):
    rows = []
    for n, (wallet, name) in enumerate(pairs):
        rows.append(
            Row(
                evt_tx_hash=n.to_bytes(32, "big"),
                evt_index=0,
                name_id=name,
                event_time=dt.datetime(2024, 1, 1, tzinfo=UTC),
                expires_at=dt.datetime(2025, 1, 1, tzinfo=UTC),
                kind="register",
                version=5,
                wallet=wallet,
                base_wei=Decimal(1),
                premium_wei=Decimal(0),
            )
        )
    return spark.createDataFrame(rows, schemas.EVENTS)


def _brute_clusters(pairs, max_names):
    names_of = defaultdict(set)
    for w, n in pairs:
        if w is not None:
            names_of[w].add(n)
    keep = sorted(w for w, ns in names_of.items() if len(ns) <= max_names)
    comp = {w: {w} for w in keep}
    changed = True
    while changed:
        changed = False
        for a in keep:
            for b in keep:
                if comp[a] is not comp[b] and names_of[a] & names_of[b]:
                    merged = comp[a] | comp[b]
                    for w in merged:
                        comp[w] = merged
                    changed = True
    return {w: (min(comp[w]), len(comp[w])) for w in keep}


def test_wallet_clusters_small_graph(spark):
    # Wallets and names made up for the test: a chain w1-w2-w3 through two
    # names, a separate pair, a loner, a bulk sender touching everything, a
    # NULL sender, and byte values above 0x7f to check unsigned ordering.
    hi = b"\xff\x01"
    pairs = [
        (b"w2", b"n1"), (b"w1", b"n1"), (b"w3", b"n2"), (b"w2", b"n2"),
        (b"\x90", b"n3"), (hi, b"n3"), (b"w9", b"n4"), (None, b"n1"),
    ] + [(b"bulk", bytes([i])) for i in range(6)] + [(b"bulk", b"n1"), (b"bulk", b"n3")]
    got = {
        bytes(r.wallet): (bytes(r.cluster_id), r.cluster_size)
        for r in network.wallet_clusters(_events_from_pairs(spark, pairs), max_names=5).collect()
    }
    want = _brute_clusters(pairs, 5)
    assert got == want
    assert got[hi] == (b"\x90", 2)
    assert b"bulk" not in got


def test_wallet_clusters_link_only_wallets_that_share_a_name(spark, monkeypatch):
    # Wallets and names made up for the test: two wallets share one name, all other names have one wallet.
    pairs = [(b"w%d" % (k % 5), b"n%d" % k) for k in range(40)] + [(b"w1", b"n0")]
    links, components = [], network.connected_components
    monkeypatch.setattr(network, "connected_components", lambda edges: components(links.append(edges.count()) or edges))
    got = {bytes(r.wallet): r.cluster_size for r in network.wallet_clusters(_events_from_pairs(spark, pairs)).collect()}
    assert got == {b"w0": 2, b"w1": 2, b"w2": 1, b"w3": 1, b"w4": 1}
    assert links == [1]


def _union_find_clusters(pairs, max_names):
    names_of = defaultdict(set)
    for w, n in pairs:
        if w is not None:
            names_of[w].add(n)
    keep = {w for w, ns in names_of.items() if len(ns) <= max_names}
    parent = {w: w for w in keep}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_name = {}
    for w in sorted(keep):
        for n in names_of[w]:
            if n in first_of_name:
                a, b = find(w), find(first_of_name[n])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_of_name[n] = w
    size = defaultdict(int)
    for w in keep:
        size[find(w)] += 1
    return {w: (find(w), size[find(w)]) for w in keep}


def test_wallet_clusters_long_chain(spark):
    # Made-up wallets w000..w059 linked in a path: w_i and w_(i+1) share name n_i.
    pairs = []
    for i in range(59):
        pairs += [(b"w%03d" % i, b"n%03d" % i), (b"w%03d" % (i + 1), b"n%03d" % i)]
    got = {
        bytes(r.wallet): (bytes(r.cluster_id), r.cluster_size)
        for r in network.wallet_clusters(_events_from_pairs(spark, pairs[::-1])).collect()
    }
    assert got == {b"w%03d" % i: (b"w000", 60) for i in range(60)}


def test_wallet_clusters_match_union_find_on_tables(spark, sf001):
    ev = events.unify_events(RegistryTables.load(spark, sf001), ["wallet", "name_id"])
    pairs = [(bytes(r.wallet) if r.wallet is not None else None, bytes(r.name_id)) for r in ev.collect()]
    want = _union_find_clusters(pairs, 1000)
    got = {
        bytes(r.wallet): (bytes(r.cluster_id), r.cluster_size)
        for r in network.wallet_clusters(ev).collect()
    }
    assert got == want
    assert max(size for _, size in want.values()) > 1


def test_renewal_model_beats_constant(spark, sf001):
    ev = events.unify_events(RegistryTables.load(spark, sf001))
    r = propensity.renewal_scores(ev)[1].first()
    assert r.heldout_terms > 100
    assert r.model_log_loss < r.baseline_log_loss


def test_renewal_model_is_no_worse_than_constant_on_few_terms(spark, tiny):
    r = catalog.renewal_model_evaluation(spark, tiny).first()
    assert r.model_log_loss <= r.baseline_log_loss + 1e-4


def test_renewal_scores_cover_live_leases(spark, sf001, tmp_path):
    scores = jobs.write_renewal_scores(spark, sf001, str(tmp_path))
    evaluation = spark.read.parquet(str(tmp_path / "evaluation")).first()
    assert evaluation.model_log_loss < evaluation.baseline_log_loss
    live = catalog.active_intervals(spark, sf001).where(
        F.col("end_time") > F.lit("2026-07-01").cast("timestamp")
    )
    assert scores.count() == live.count() == scores.select("name_id").distinct().count()
    bounds = scores.agg(F.min("renewal_probability"), F.max("renewal_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    renewals = {r.expiry_month: r for r in propensity.expiring_renewal_forecast(scores).collect()}
    revenue_per_month = payments.renewal_revenue_forecast(catalog.lease_yearly_costs(spark, sf001), scores).collect()
    chances = defaultdict(list)
    for r in scores.collect():
        chances[dt.datetime(r.end_time.year, r.end_time.month, 1)].append(r.renewal_probability)
    assert set(chances) == set(renewals) == {r.expiry_month for r in revenue_per_month}
    for r in revenue_per_month:
        forecast, own = renewals[r.expiry_month], chances[r.expiry_month]
        assert r.leases == forecast.expirations == len(own)
        assert abs(forecast.expected_renewals - sum(own)) < 1e-6
        assert min(own) * r.full_eth - 1e-9 <= r.expected_eth <= max(own) * r.full_eth + 1e-9


def test_approx_distinct_within_five_percent(spark, sf001):
    ev = events.unify_events(RegistryTables.load(spark, sf001))
    exact_w = {
        r.month: r.n
        for r in ev.where("wallet is not null")
        .groupBy(month_of("event_time").alias("month"))
        .agg(F.countDistinct("wallet").alias("n"))
        .collect()
    }
    approx_w = {r.month: r.approx_wallets for r in activity.approx_monthly_active_wallets(ev).collect()}
    assert set(exact_w) == set(approx_w)
    assert all(abs(approx_w[m] - n) <= 0.05 * n for m, n in exact_w.items())
    exact_n = {
        r.month: r.n
        for r in ev.groupBy(month_of("event_time").alias("month")).agg(F.countDistinct("name_id").alias("n")).collect()
    }
    approx_n = {r.month: r.approx_names for r in activity.approx_distinct_names_per_month(ev).collect()}
    assert all(abs(approx_n[m] - n) <= 0.05 * n for m, n in exact_n.items())


def test_quantiles_within_rank_error(spark, sf001):
    t = RegistryTables.load(spark, sf001)
    pays = events.splice_corrections(events.unify_events(t), t.curated)
    got = {r.month: r for r in revenue.approx_renewal_cost_quantiles(pays).collect()}
    costs = defaultdict(list)
    for r in pays.where("kind = 'renew' and base_wei is not null").select("event_time", "base_wei").collect():
        m = dt.datetime(r.event_time.year, r.event_time.month, 1)
        costs[m].append(float(r.base_wei) / 1e18)
    assert set(got) == set(costs)
    for m, values in costs.items():
        values.sort()
        n = len(values)
        assert got[m].renewals == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[m], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (m, col, v)
            slack = max(0.01 * n, 1)
            assert any(abs(rk - q * n) <= slack for rk in ranks), (m, col, v)
