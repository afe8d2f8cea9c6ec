"""Jobs over loan status and renewals, each a function of ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import loans
from loanbook.plans.common import DEFAULT_AS_OF
from loanbook.policy import DEFAULT_POLICY, Policy
from loanbook.sources.tables import Tables


def canonical_loans(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per open loan as of a date: dates, days past due, decoded state, renewal and status."""
    return loans.canonical_loans(Tables(spark, root), as_of, policy)


def renewal_detection(spark: SparkSession, root: str) -> DataFrame:
    """Per loan of any state: renewed by reopening or by extension payment, and when."""
    return loans.renewal_detection(Tables(spark, root))


def loan_notifications(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Who must be told about each open loan: one row per loan and recipient role."""
    return loans.loan_notifications(Tables(spark, root), as_of, policy)
