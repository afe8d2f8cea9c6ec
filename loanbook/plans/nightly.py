"""The nightly run: land the snapshot, derive loans, prices and alerts from it, and report the digest.

Everything is derived from the raw layer with the landed snapshot in it. Outputs go under one work folder, each step in
its own dataset. The event log is appended to last, when all else has succeeded, and the run's marker
``_runs/<as_of>`` follows it; a consumer that reads only marked runs sees the whole run or none of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import alerts, catalog, ingest, loans, pricing
from loanbook.policy import DEFAULT_POLICY, Policy
from loanbook.sources import snapshots
from loanbook.sources.tables import RAW_TABLE_KEYS, Tables


def with_landed(tables: Tables, raw_root: str) -> Tables:
    """The raw tables with what was landed under ``raw_root`` added, in their own columns."""
    added = {}
    for name in RAW_TABLE_KEYS:
        raw = getattr(tables, name)
        landed = snapshots.landed_rows(tables.spark, raw_root, name)
        added[name] = raw.unionByName(landed.select(*[c for c in raw.columns if c in landed.columns]), allowMissingColumns=True)
    return tables.with_tables(**added)


def nightly_refresh(spark: SparkSession, root: str, snapshot_root: str, work_root: str, event_log: str,
                    as_of: dt.date, now: dt.datetime, upload: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    work, day = work_root.rstrip("/"), as_of.isoformat()
    tables = Tables(spark, root)
    snapshots.land_snapshot(spark, snapshot_root, tables.source_columns, f"{work}/raw", now)
    landed = with_landed(tables, f"{work}/raw")
    current = ingest.publish_current_views(landed, f"{work}/current", full_load=now)
    # one row per key, so that no later step reads the load history again
    tables = tables.with_tables(
        loan_events=spark.read.parquet(event_log), **{name: spark.read.parquet(path) for name, path in current.items()}
    )
    catalog.merge_catalog(tables.catalog_sheet, upload).write.mode("overwrite").parquet(f"{work}/vehicle_catalog")
    merged = spark.read.parquet(f"{work}/vehicle_catalog")
    loans.canonical_loans(tables, as_of, policy).write.mode("overwrite").parquet(f"{work}/canonical_loans/as_of={day}")
    pricing.write_snapshot(pricing.pricing_snapshot(tables, merged, as_of, policy), f"{work}/pricing_snapshots", as_of)
    digest = f"{work}/digest/as_of={day}"
    alerts.daily_digest(tables, merged, as_of, now, policy).write.mode("overwrite").parquet(digest)
    alerts.append_pending(alerts.pending_events(tables, event_log, as_of, policy), event_log, as_of)
    snapshots.publish_marker(spark, f"{work}/_runs/{day}")
    return spark.read.parquet(digest)
