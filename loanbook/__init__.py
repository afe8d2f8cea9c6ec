"""loanbook: portfolio analytics for a collateralised (vehicle pawn) lender, on Apache Spark.

The library lands daily snapshots of the lending system, reduces the append-only raw layer
to one current row per key, derives each open loan's traffic-light status, detects renewals
and renewal chains, profiles data quality, validates a vehicle catalog, appraises collateral,
prices loans in realization, and builds idempotent alert events and portfolio marts.

Everything is a DataFrame -> DataFrame function; I/O lives in ``loanbook.sources`` and
``loanbook.streaming``. Business dates (``as_of``) and the lending policy are always arguments.
"""

__all__ = ["policy"]
