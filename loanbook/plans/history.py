"""Jobs over the whole load history, each a function of ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import event_audit, history
from loanbook.plans.common import DEFAULT_AS_OF, DEFAULT_FIRST_DAY, DEFAULT_LOGGED_DAY
from loanbook.policy import DEFAULT_POLICY, Policy
from loanbook.sources.tables import Tables


def contract_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each loan's state, due date and close date, with the period of each."""
    return history.contract_history(Tables(spark, root))


def portfolio_history(spark: SparkSession, root: str, first_day: dt.date = DEFAULT_FIRST_DAY,
                      last_day: dt.date = DEFAULT_LOGGED_DAY, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open loans and principal per status for each day, as the data stood on that day."""
    return history.portfolio_history(Tables(spark, root), first_day, last_day, policy)


def lifecycle_event_audit(spark: SparkSession, root: str, first_day: dt.date = DEFAULT_FIRST_DAY,
                          last_day: dt.date = DEFAULT_LOGGED_DAY, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Status changes and sale-stage starts that were logged, missed or logged unexpectedly."""
    return event_audit.lifecycle_event_audit(Tables(spark, root), first_day, last_day, policy)


def journal_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Principal, interest, storage fee and penalty moved per month and kind of operation."""
    return history.journal_by_month(Tables(spark, root))


def vehicle_history(spark: SparkSession, root: str) -> DataFrame:
    """Loans, clients and money lent per vehicle."""
    return history.vehicle_history(Tables(spark, root))


def loan_vintages(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How the loans of each issue month ended as they aged."""
    return history.loan_vintages(Tables(spark, root), as_of)
