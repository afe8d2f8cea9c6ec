"""Snapshot files landed as a stream: each new NDJSON file lands exactly once.

Files arrive as ``<inbox>/<TABLE>/date=<date>/load=<load time>/*.json``, or ``*.json.gz``. Each table is one file stream whose checkpoint
remembers the files already landed, so a restart neither repeats nor skips a file. The load time is read from the path,
which a copy of the file keeps, and the path is the lineage. Rows are typed exactly as batch landing types them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.sources.snapshots import typed_rows
from loanbook.sources.tables import LINEAGE_COLUMNS, RAW_TO_SOURCE

#: Load times in folder names, in UTC to the microsecond: two loads never share a folder.
LOAD_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"


def load_folders(loaded_at: Column) -> list[Column]:
    """Partition columns ``date`` and ``load`` of a file for this load time."""
    utc = F.to_utc_timestamp(loaded_at, F.current_timezone())
    return [F.date_format(utc, "yyyy-MM-dd").alias("date"), F.date_format(utc, LOAD_FORMAT).alias("load")]


def load_time(path: Column) -> Column:
    """The load time that a file's path names."""
    utc = F.to_timestamp(F.regexp_extract(path, "/load=([0-9T]+)/", 1), LOAD_FORMAT)
    return F.from_utc_timestamp(utc, F.current_timezone())


def stream_table(spark: SparkSession, inbox: str, raw_name: str, target: T.StructType, raw_root: str,
                 checkpoint_root: str, max_files_per_trigger: int | None = None) -> None:
    """Land the table's files now in the inbox and stop; a later call resumes.

    A micro-batch may hold many files: each row carries its own file's load time and path, so
    batching files together changes nothing in the result. Files of any age are taken, so a
    backfill that arrives late is landed like all others."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = F.col("_metadata.file_path")
    lines = reader.text(f"{inbox.rstrip('/')}/{RAW_TO_SOURCE[raw_name]}/*/*/*.{{json,json.gz}}").select(
        "value", load_time(path).alias("loaded_at"), path.alias("source_blob")
    )
    columns = T.StructType([f for f in target.fields if f.name not in LINEAGE_COLUMNS])
    query = (
        typed_rows(lines, columns).writeStream.format("parquet")
        .option("path", f"{raw_root.rstrip('/')}/{raw_name}")
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{raw_name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_snapshots(spark: SparkSession, inbox: str, targets: Mapping[str, T.StructType], raw_root: str,
                     checkpoint_root: str) -> None:
    for raw_name, target in sorted(targets.items()):
        stream_table(spark, inbox, raw_name, target, raw_root, checkpoint_root)


def landed_per_load(spark: SparkSession, raw_root: str, raw_names: Iterable[str]) -> DataFrame:
    """Rows landed per table and load time."""
    parts = [
        spark.read.parquet(f"{raw_root.rstrip('/')}/{name}").groupBy("loaded_at").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "loaded_at", "rows")
        for name in raw_names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
