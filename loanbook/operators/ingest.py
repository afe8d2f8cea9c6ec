"""The raw layer: current views, load reconciliation and the loans_raw mapping.

The raw layer is append-only: every load adds a full copy of each source table with its load
time (``loaded_at``) and snapshot file (``source_blob``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators.current import latest_after_load, latest_per_key
from loanbook.sources.tables import LINEAGE_COLUMNS, RAW_TABLE_KEYS, Tables

LOANS_RAW_SCHEMA = (
    "contract_id STRING, vehicle_id STRING, client_name STRING, vehicle_make STRING, vehicle_model STRING, "
    "vehicle_year BIGINT, loan_amount DECIMAL(18,2), issue_date DATE, due_date DATE, status_raw STRING, "
    "renewed BOOLEAN, renewed_date DATE, loaded_at TIMESTAMP"
)


def current_view(tables: Tables, name: str) -> DataFrame:
    """The current view of one raw table: one row per non-NULL key, its newest landed row."""
    return latest_per_key(getattr(tables, name), RAW_TABLE_KEYS[name])


def publish_current_views(tables: Tables, target_root: str, full_load: dt.datetime | None = None) -> dict[str, str]:
    """Write the current view of every raw table to ``<target_root>/<table>_current.parquet``
    (replacing an earlier run); returns the written paths. With the time of a ``full_load`` that holds nearly all keys,
    the same rows take less shuffling."""
    paths = {}
    for name, key in RAW_TABLE_KEYS.items():
        path = f"{target_root.rstrip('/')}/{name}_current.parquet"
        view = latest_after_load(getattr(tables, name), key, full_load) if full_load else current_view(tables, name)
        view.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def raw_layer_summary(spark: SparkSession, tables: Tables, current_paths: dict[str, str]) -> DataFrame:
    """Per raw table: all landed rows, current rows (from the published views) and last load."""
    parts = []
    for name, key in RAW_TABLE_KEYS.items():
        landed = getattr(tables, name).agg(
            F.count(F.lit(1)).alias("landed_rows"), F.max("loaded_at").alias("max_loaded_at")
        )
        current = spark.read.parquet(current_paths[name]).agg(F.count(F.lit(1)).alias("current_rows"))
        # Both sides are single-row aggregates; the union + max pairs them without a join.
        parts.append(
            landed.select(F.lit(name).alias("table_name"), "landed_rows", F.lit(None).cast("bigint").alias("current_rows"),
                          "max_loaded_at")
            .unionByName(current.select(F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("landed_rows"),
                                        "current_rows", F.lit(None).cast("timestamp").alias("max_loaded_at")))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(
        F.max("landed_rows").alias("landed_rows"), F.max("current_rows").alias("current_rows"),
        F.max("max_loaded_at").alias("max_loaded_at"),
    )


def load_reconciliation(tables: Tables) -> DataFrame:
    """Per raw table and snapshot file: the file's lines (distinct rows of its first load) against
    the rows landed from it over every load, how many loads, and the last load time."""
    parts = []
    for name in RAW_TABLE_KEYS:
        raw = getattr(tables, name)
        data_cols = [c for c in raw.columns if c not in LINEAGE_COLUMNS]
        landed = raw.groupBy("source_blob").agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_distinct("loaded_at").alias("loads"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min("loaded_at").alias("_first"),
        )
        first_rows = raw.join(
            landed.select("source_blob", F.col("_first").alias("loaded_at")), ["source_blob", "loaded_at"], "left_semi"
        )
        lines = first_rows.select("source_blob", *data_cols).distinct().groupBy("source_blob").agg(
            F.count(F.lit(1)).alias("file_lines")
        )
        parts.append(
            landed.join(lines, "source_blob", "left").select(
                F.lit(name).alias("table_name"),
                "source_blob",
                F.coalesce(F.col("file_lines"), F.lit(0)).cast("bigint").alias("file_lines"),
                "landed_rows",
                "loads",
                "last_loaded_at",
                (F.coalesce(F.col("file_lines"), F.lit(0)) == F.col("landed_rows")).alias("matched"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_load_rows(raw: DataFrame) -> DataFrame:
    """Rows of every load on the latest load date (UTC) present; exact copies stay.

    The load time itself is compared with the start of that date, so files of older loads are skipped."""
    newest = F.unix_seconds(raw.select(F.max("loaded_at")).scalar())
    return raw.where(F.col("loaded_at") >= F.timestamp_seconds(newest - newest % 86400))


def map_contracts(contracts: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Contract snapshot rows as loans_raw rows: text id, principal from minor units, renamed
    dates, typed empty client and vehicle columns, and the run's load time."""
    null = F.lit(None)
    return contracts.select(
        F.col("contract_id").cast("string").alias("contract_id"),
        null.cast("string").alias("vehicle_id"),
        null.cast("string").alias("client_name"),
        null.cast("string").alias("vehicle_make"),
        null.cast("string").alias("vehicle_model"),
        null.cast("bigint").alias("vehicle_year"),
        (F.col("deposit_sum").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("loan_amount"),
        F.col("contract_date").alias("issue_date"),
        F.col("plan_close_date").alias("due_date"),
        null.cast("string").alias("status_raw"),
        null.cast("boolean").alias("renewed"),
        null.cast("date").alias("renewed_date"),
        F.to_timestamp(F.lit(loaded_at.isoformat())).alias("loaded_at"),
    )


def append_loans_raw(rows: DataFrame, target: str) -> int:
    """Append rows to the loans_raw table at ``target`` with its explicit names and types, a value that its type cannot
    hold failing the write; returns the number of rows appended (counted by an observation on the write itself)."""
    expected = T.StructType.fromDDL(LOANS_RAW_SCHEMA)
    typed = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in expected))
    observed = Observation("loans_raw_append")
    typed.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target)
    try:
        return int(observed.get["rows"])
    except Exception:  # an empty write may leave the observation without a row
        return int(typed.count())
