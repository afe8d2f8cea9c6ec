"""Raw-layer and fingerprint jobs, each a function of ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import ingest, reference_audit
from loanbook.plans.common import DEFAULT_LOGGED_DAY, DEFAULT_NOW
from loanbook.sources import fingerprint, snapshots
from loanbook.sources.tables import RAW_TABLE_KEYS, Tables


def raw_schema_from_fingerprint(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_LOGGED_DAY) -> DataFrame:
    """Typed raw schema of every source table from one day's fingerprint."""
    return fingerprint.raw_schema_from_fingerprint(Tables(spark, root).source_columns, run_date)


def fingerprint_drift(spark: SparkSession, root: str) -> DataFrame:
    """Differences of each day's fingerprint from the first day's."""
    return fingerprint.fingerprint_drift(Tables(spark, root).source_columns)


def landing_type_guard(spark: SparkSession, root: str) -> DataFrame:
    """Per day and table, column types on which the fingerprint and the raw table disagree."""
    tables = Tables(spark, root)
    targets = {name: getattr(tables, name).schema for name in RAW_TABLE_KEYS}
    return fingerprint.landing_type_guard(tables.source_columns, targets)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot file: its lines against the rows landed from it."""
    return ingest.load_reconciliation(Tables(spark, root))


def map_contracts_to_loans(spark: SparkSession, root: str, loaded_at: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The newest contract snapshot as loans_raw rows."""
    return ingest.map_contracts(ingest.latest_load_rows(Tables(spark, root).raw_contracts), loaded_at)


def append_contracts_to_loans(spark: SparkSession, root: str, target: str, loaded_at: dt.datetime = DEFAULT_NOW) -> int:
    """Append the newest contract snapshot to the loans_raw table at ``target``; returns the appended rows."""
    return ingest.append_loans_raw(map_contracts_to_loans(spark, root, loaded_at), target)


def gated_extraction(spark: SparkSession, root: str, target: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Extract a snapshot for every day of a range, both ends included, unless the source's columns changed that day."""
    return snapshots.extract_days(Tables(spark, root), first_day, last_day, target)


def raw_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per relation between raw tables and day: references whose target landed in time, later, or never."""
    return reference_audit.raw_reference_audit(Tables(spark, root))
