"""Every query with DuckDB SQL beside it agrees with that SQL on real tables."""

import pytest

from leaseflow.operators import activity, ledger, quality
from leaseflow.plans import catalog, jobs
from leaseflow.sources import ingest

import oracle

# Monthly USD values are rounded to cents on both sides; a product that lies
# within floating-point error of a half cent may round apart.
LOOSE = {c: 0.0100001 for c in ["registration_usd", "premium_usd", "renewal_usd", "total_usd", "average_usd"]}
# Differences of two large amounts keep fewer digits.
LOOSE |= {c: 1e-5 for c in ["change_usd", "from_payments_usd", "from_size_usd", "from_price_usd"]}


JOB_SQL = {
    "registry_event_ingest": ingest.REGISTRY_EVENT_INGEST_SQL,
    "price_ingest": ingest.PRICE_INGEST_SQL,
    "ledger_ingest": ingest.LEDGER_INGEST_SQL,
    "result_export_write": activity.ACTIONS_PER_MONTH_SQL,
}


@pytest.mark.parametrize("name", sorted(JOB_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_jobs_match_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert oracle.compare(df, data_dir, JOB_SQL[name]) == []
