"""Keeps the current view of every raw table up to date by merging new loads into it.

A view is stored as generations: each merge reads the newest complete generation and the new loads alone, and writes the
next one. A generation counts once its ``_SUCCESS`` marker is there, which Spark writes last, so a merge that fails leaves
the view before it readable. Beside its columns, each row keeps what the last merge did to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.time import utc_timestamp_lit
from loanbook.operators.current import latest_per_key
from loanbook.sources.snapshots import _fs
from loanbook.sources.tables import LINEAGE_COLUMNS, RAW_TABLE_KEYS, Tables

#: Column of a stored view: the merged loads that had the row's key, and whether it was new, changed or the same.
MERGED = "_merged"


def generations(spark: SparkSession, target: str, name: str) -> list[int]:
    """Numbers of the complete generations of a view, oldest first."""
    fs, folder = _fs(spark, f"{target}/{name}")
    if not fs.exists(folder):
        return []
    found = [status.getPath() for status in fs.listStatus(folder)]
    return sorted(int(path.getName()) for path in found if fs.exists(_fs(spark, f"{path}/_SUCCESS")[1]))


def _next_path(spark: SparkSession, target: str, name: str) -> str:
    """A failed merge may have left a folder with the next number, so every folder counts here."""
    fs, folder = _fs(spark, f"{target}/{name}")
    taken = [int(status.getPath().getName()) for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return f"{target}/{name}/{max(taken, default=0) + 1}"


def read_view(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The current view of a raw table, one row per key, as the last complete merge left it."""
    return spark.read.parquet(f"{target}/{name}/{generations(spark, target, name)[-1]}").drop(MERGED)


def _end_of(day: dt.date) -> Column:
    return utc_timestamp_lit(f"{day + dt.timedelta(days=1)}T00:00:00Z")


def store_views(tables: Tables, target: str, base_day: dt.date) -> None:
    """Store the view of every raw table as it stood at the end of a UTC day."""
    nothing = F.array().cast("array<struct<loaded_at:timestamp,outcome:string>>")
    for name, key in RAW_TABLE_KEYS.items():
        view = latest_per_key(getattr(tables, name).where(F.col("loaded_at") < _end_of(base_day)), key)
        view.withColumn(MERGED, nothing).write.parquet(_next_path(tables.spark, target, name))


def merged_view(view: DataFrame, loads: DataFrame, key: str) -> DataFrame:
    """``view`` with the rows of ``loads`` merged in, in the order of their load times, and :data:`MERGED`.

    A row never replaces one that was loaded later. Rows are compared by a 64-bit hash of all columns but those of the
    load. Everything about a key is one aggregate, so copies shrink before the shuffle.
    """
    columns = [c for c in view.columns if c not in (key, MERGED)]
    values = [F.col(c) for c in columns if c not in LINEAGE_COLUMNS]
    digest = F.xxhash64(*values, *(c.isNull() for c in values))  # the hash skips nulls, so their places are hashed too
    marked = view.select(key, *columns, F.lit(0).alias("_turn")).unionByName(
        loads.where(F.col(key).isNotNull()).select(key, *columns, F.lit(1).alias("_turn"))
    )
    step = F.struct("_turn", "loaded_at", digest.alias("digest"))
    merged = marked.groupBy(key).agg(
        F.max_by(F.struct(*columns), "loaded_at").alias("_row"), F.array_sort(F.collect_set(step)).alias("_steps")
    )
    # what stood in the view when a load came: of the steps before it, the one loaded last
    outcome = """transform(filter(_steps, s -> s._turn = 1), s -> struct(s.loaded_at as loaded_at,
        case when array_position(_steps, s) = 1 then 'new'
             when array_max(transform(slice(_steps, 1, int(array_position(_steps, s)) - 1),
                            b -> struct(b.loaded_at, b.digest))).digest = s.digest then 'same'
             else 'changed' end as outcome))"""
    return merged.select(key, "_row.*", F.expr(outcome).alias(MERGED)).select(*[c for c in view.columns if c != MERGED], MERGED)


def merge_loads(tables: Tables, target: str, name: str, loads: Column) -> DataFrame:
    """Merge the loads of one raw table that ``loads`` picks into its view. Per load: ``new_keys``, ``changed_keys``,
    ``same_keys`` and ``view_rows``, the rows of the view after it."""
    spark, before = tables.spark, read_view(tables.spark, target, name)
    path = _next_path(spark, target, name)
    merged_view(before, getattr(tables, name).where(loads), RAW_TABLE_KEYS[name]).write.parquet(path)
    counts = spark.read.parquet(path).select(F.inline(MERGED)).groupBy("loaded_at").agg(
        *(F.count_if(F.col("outcome") == kind).alias(f"{kind}_keys") for kind in ("new", "changed", "same"))
    )
    so_far = Window.partitionBy(F.lit(name)).orderBy("loaded_at")  # a row per load
    return counts.select(
        F.lit(name).alias("table_name"), "*", (F.sum("new_keys").over(so_far) + F.lit(before.count())).alias("view_rows")
    )


def merge_new_loads(tables: Tables, target: str, base_day: dt.date) -> DataFrame:
    """Merge every load after a UTC day into the stored views; one row per table and load."""
    results = [merge_loads(tables, target, name, F.col("loaded_at") >= _end_of(base_day)) for name in RAW_TABLE_KEYS]
    out = results[0]
    for result in results[1:]:
        out = out.unionByName(result)
    return out
