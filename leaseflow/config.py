"""Parameters shared by the lease analytics jobs.

Every constant here is a default; each operator takes the value as an
argument so that a caller can re-run a metric with other settings.
"""

from __future__ import annotations

import datetime as _dt

UTC = _dt.timezone.utc

# Days after a term ends during which the holder can still renew.
GRACE_DAYS = 90

# Default evaluation instant for metrics that depend on "now".
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, tzinfo=UTC)

# The earlier report that restatements are measured against.
RESTATED_AS_OF = _dt.datetime(2026, 6, 1, tzinfo=UTC)

# Instant at which the independent expiry snapshot was taken.
SNAPSHOT_AS_OF = _dt.datetime(2026, 6, 20, tzinfo=UTC)

# Settlement token used to convert token revenue to USD.
PRICE_CHAIN = "ethereum"
PRICE_TOKEN = bytes.fromhex("28c7be11ed4525226b842d14c7a179c656fd3488")
PRICE_SINCE = _dt.datetime(2019, 5, 1, tzinfo=UTC)

# Half-open window in which version-4 renewal costs were recorded wrongly,
# and the controller version whose renewals are replaced there.
CORRECTION_START = _dt.datetime(2024, 12, 1, tzinfo=UTC)
CORRECTION_END = _dt.datetime(2025, 10, 1, tzinfo=UTC)
CORRECTION_VERSION = 4

# Accrual ledger book and revenue accounts, with the category of each account.
LEDGER_REVENUE_BOOK = "REV"
LEDGER_CASH_BOOK = "CASH"
LEDGER_ACCOUNT_CATEGORY = {3211: "Registration", 3212: "Renewal"}

# Band (in percent) inside which event revenue and ledger revenue agree.
RECONCILE_LOW_PCT = 94.0
RECONCILE_HIGH_PCT = 102.0

# Reports: smallest cohort worth plotting, recent windows and horizons.
MIN_COHORT_TERMS = 100
RUN_RATE_MONTHS = 3
RECENT_COHORTS = 6
HORIZON_MONTHS = 24
NEXT_YEAR_MONTHS = 12

# Wei per whole token.
WEI_PER_TOKEN = 10**18

# Action categories.
REGISTRATION = "Registration"
PREMIUM = "Premium"
RENEWAL = "Renewal"
ACTION_CATEGORIES = (REGISTRATION, PREMIUM, RENEWAL)

# Event kinds in the canonical log.
KIND_REGISTER = "register"
KIND_RENEW = "renew"

# Tenure buckets by number of renewals inside the current lease interval.
TENURE_BUCKETS = ("0 renewals (one-shot)", "1 renewal", "2 renewals", "3+ renewals")

# Wallets that touch more names than this are treated as bulk senders.
BULK_SENDER_NAMES = 1000
