"""Defaults shared by the packaged jobs.

Each job takes ``(spark, root)`` where ``root`` holds the tables, plus keyword parameters with
the defaults below. A scheduler passes the real business date; the defaults describe the day
after the last daily load of the tables the jobs were built against.
"""

from __future__ import annotations

import datetime as dt

# Business date of a run when the caller passes none.
DEFAULT_AS_OF = dt.date(2027, 1, 1)
# A day whose events are already logged, for the event-dedup jobs.
DEFAULT_LOGGED_DAY = dt.date(2026, 12, 31)
# The moment a morning run looks at the data.
DEFAULT_NOW = dt.datetime(2027, 1, 1, 9, 5, 0, tzinfo=dt.timezone.utc)
# Client catalog upload imported by default.
DEFAULT_UPLOAD = "sheet-2026-11-02"
# First day of the daily loads.
DEFAULT_FIRST_DAY = dt.date(2026, 9, 1)
