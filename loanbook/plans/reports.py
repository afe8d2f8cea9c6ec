"""Balance, card and data-quality report jobs, each a function of ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import accrual_search, balances, cards, catalog, discovery
from loanbook.plans.common import DEFAULT_AS_OF, DEFAULT_UPLOAD
from loanbook.policy import DEFAULT_POLICY, Policy
from loanbook.sources.tables import Tables


def accrued_balance(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Balance owed per open loan under its terms (rule not confirmed)."""
    return balances.accrued_balance(Tables(spark, root), as_of)


def reconcile_balances(spark: SparkSession, root: str, group_by: str = "storage_type") -> DataFrame:
    """Computed balances against the lending system's own figures, per group."""
    return balances.reconcile_balances(Tables(spark, root), group_by)


def loan_card(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, upload: str = DEFAULT_UPLOAD,
              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per open loan: header, prices, latest appraisal with factors, events and offers."""
    tables = Tables(spark, root)
    return cards.loan_card(tables, catalog.settle(catalog.merge_catalog(tables.catalog_sheet, upload)), as_of, policy)


def discovery_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every named profiling query's result rows, logged under its name."""
    return discovery.discovery_report(Tables(spark, root), as_of)


def accrual_rule_search(spark: SparkSession, root: str) -> DataFrame:
    """How well each reading of the accrual rule explains what the lending system charged, per storage type."""
    return accrual_search.accrual_rule_search(Tables(spark, root))
