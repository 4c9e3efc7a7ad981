"""Default parameters of the snapshot jobs.

A snapshot is taken at a moment ``SNAPSHOT_TIME``; the jobs run "as of" its
day unless told otherwise.  Every job takes these as keyword arguments, so an
orchestrator passes its own run time instead.
"""

from __future__ import annotations

import datetime as dt

SNAPSHOT_TIME = dt.datetime(2025, 6, 30, 12, 0, 0)
AS_OF = SNAPSHOT_TIME.date()
BILLING_TIME = dt.datetime(2025, 6, 30, 6, 0, 0)      # the daily billing run
LINK_ISSUE_TIME = dt.datetime(2025, 7, 1, 0, 0, 0)     # gateway answers are applied
DAY_END = dt.datetime(2025, 7, 1, 23, 0, 0)            # the last run of the day after the snapshot
FORECAST_DAY = dt.date(2025, 3, 31)                    # far enough back to know how it turned out
PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2025, 6, 30)
BASE_URL = "https://cobranca.example.com"
DEFAULT_PIX_KEY = "pagamentos@empresa.example"
COMPANY_NAME = "Empresa Exemplo"
