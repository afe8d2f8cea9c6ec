"""Dated NDJSON snapshots of the source tables: extraction, and landing into the raw layer.

A snapshot is ``<root>/<run_date>/<TABLE>.ndjson`` (a Spark JSON dataset of gzip files: one JSON object per
line, upper-case keys, ISO dates and timestamps, decimals as quoted text, NULLs written out).
Landing reads keys in their upper-case form as text and casts them exactly, into folders of its own run.
A completion marker that names the run comes last, and readers take the last marked run of each date:
a failed run shows nothing, and a rerun of a date replaces that date's rows in all tables at once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators.current import latest_per_key
from loanbook.sources.fingerprint import KNOWN_TYPE_CODES, fingerprint_drift
from loanbook.sources.tables import RAW_TABLE_KEYS, RAW_TO_SOURCE, Tables

SOURCE_TO_RAW = {v: k for k, v in RAW_TO_SOURCE.items()}

#: Keys stand in every line, so files shrink about tenfold. One task reads a whole file, hence the bound on its lines.
LINE_FILES = {"compression": "gzip", "ignoreNullFields": "false", "maxRecordsPerFile": 1_000_000}


class SnapshotError(RuntimeError):
    """A snapshot cannot be extracted or landed; nothing was written."""


def observed_rows(observation: Observation, name: str, written) -> int:
    """Rows counted by an observation on a write; when the write produced no metrics (an empty
    result), count the written output instead."""
    try:
        return int(observation.get[name])
    except Exception:  # an empty write may leave the observation without a row
        return int(written().count())


def _type_of(code: int, scale: int | None) -> str:
    s = scale or 0
    if code in (7, 8) or (code == 16 and s == 0):
        return "BIGINT"
    if code == 16:
        return f"DECIMAL(19,{-s})"
    return {12: "DATE", 35: "TIMESTAMP", 27: "DOUBLE", 37: "STRING"}[code]


def day_fingerprint(source_columns: DataFrame, run_date: dt.date) -> dict[str, list[tuple[str, int, int | None]]]:
    """One day's column list per source table, in position order. Schema metadata only: one row
    per source column."""
    rows = (
        source_columns.where(F.col("run_date") == F.lit(run_date.isoformat()).cast("date"))
        .select("table_name", "position", "column_name", "type_code", "scale")
        .orderBy("table_name", "position")
        .collect()
    )
    out: dict[str, list[tuple[str, int, int | None]]] = {}
    for r in rows:
        out.setdefault(r["table_name"], []).append((r["column_name"].upper(), r["type_code"], r["scale"]))
    return out


def _as_json_value(col: F.Column, spark_type: str) -> F.Column:
    if spark_type == "DATE":
        return col.cast("string")
    if spark_type == "TIMESTAMP":
        return F.date_format(F.to_utc_timestamp(col, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if spark_type.startswith("DECIMAL"):
        return col.cast(spark_type).cast("string")
    if spark_type == "STRING":
        return F.make_valid_utf8(col.cast("string"))
    return col


def extract_snapshot(tables: Tables, run_date: dt.date, target_root: str, drift_gate: bool = False) -> DataFrame:
    """Write the stand-in source (current rows as of the end of ``run_date``) of every table in
    the day's fingerprint, with exactly the fingerprint's columns; returns per table the lines
    written and keys per line. An unknown type code stops the run before any file is written; with
    ``drift_gate``, so does any difference between the day's fingerprint and the first day's."""
    spark = tables.spark
    if drift_gate:
        day = F.lit(run_date.isoformat()).cast("date")
        changes = fingerprint_drift(tables.source_columns).where(F.col("run_date") == day).orderBy("table_name", "position")
        found = [f"{r['table_name']} {r['position']} {r['kind']}" for r in changes.take(20)]
        if found:
            raise SnapshotError(f"the source's columns changed on {run_date}, no table extracted: {'; '.join(found)}")
    fp = day_fingerprint(tables.source_columns, run_date)
    unknown = [(t, c, code) for t, cols in fp.items() for c, code, _ in cols if code not in KNOWN_TYPE_CODES]
    if unknown:
        t, c, code = unknown[0]
        raise SnapshotError(f"unknown type code {code} for {t}.{c}; no table extracted")
    end = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    results = []
    for source_name, cols in sorted(fp.items()):
        raw_name = SOURCE_TO_RAW.get(source_name)
        if raw_name is None:
            continue
        raw = getattr(tables, raw_name).where(F.col("loaded_at") < F.lit(end).cast("timestamp"))
        wanted = {name.lower() for name, _, _ in cols}
        current = latest_per_key(raw, RAW_TABLE_KEYS[raw_name], columns=[c for c in raw.columns if c.lower() in wanted])
        present = {c.lower() for c in current.columns}
        out_cols = []
        for name, code, scale in cols:
            col = F.col(name.lower()) if name.lower() in present else F.lit(None)
            out_cols.append(_as_json_value(col, _type_of(code, scale)).alias(name))
        observed = Observation(f"extract_{source_name}_{run_date}")
        path = f"{target_root.rstrip('/')}/{run_date.isoformat()}/{source_name}.ndjson"
        (
            current.select(*out_cols)
            .observe(observed, F.count(F.lit(1)).alias("lines"))
            .write.mode("overwrite")
            .options(**LINE_FILES)
            .json(path)
        )
        results.append((source_name, observed_rows(observed, "lines", lambda p=path: spark.read.text(p)), len(cols)))
    return spark.createDataFrame(results, "table_name string, lines bigint, keys bigint")


def extract_days(tables: Tables, first_day: dt.date, last_day: dt.date, target_root: str) -> DataFrame:
    """Extract each day of the range whose fingerprint equals the first one on record.

    Per day: ``outcome`` (``extracted`` or ``stopped``), the ``differences`` found, and the tables and lines written. On a
    stopped day nothing is extracted, and both sides of each difference go to ``<target_root>/_differences/<date>``; a day
    without a fingerprint differs in every table."""
    spark = tables.spark
    found = fingerprint_drift(tables.source_columns)
    counts = found.groupBy("run_date").count()
    drift = {r["run_date"]: r["count"] for r in counts.where(F.col("run_date").between(first_day, last_day)).collect()}
    measured = {r[0] for r in tables.source_columns.select("run_date").distinct().collect()}
    baseline = F.col("run_date") == F.lit(min(measured)).cast("date")
    known = tables.source_columns.where(baseline).select("table_name").distinct().count()
    results = []
    for n in range((last_day - first_day).days + 1):
        day = first_day + dt.timedelta(days=n)
        differences = drift.get(day, 0) if day in measured else known
        if differences:
            found.where(F.col("run_date") == F.lit(day)).write.mode("overwrite").parquet(f"{target_root}/_differences/{day}")
            results.append((day, "stopped", differences, 0, 0))
            continue
        written = extract_snapshot(tables, day, target_root).agg(F.count("*"), F.sum("lines")).first()
        results.append((day, "extracted", 0, written[0], written[1] or 0))
    return spark.createDataFrame(
        results, "run_date date, outcome string, differences bigint, tables bigint, lines bigint"
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def publish_marker(spark: SparkSession, path: str) -> None:
    """An empty file that says that everything before it was written."""
    fs, marker = _fs(spark, path)
    fs.create(marker, True).close()


def snapshot_dates(spark: SparkSession, root: str) -> list[str]:
    """Date directories under a snapshot root, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    out = []
    for n in names:
        try:
            dt.date.fromisoformat(n)
            out.append(n)
        except ValueError:
            continue
    return sorted(out)


def snapshot_tables(spark: SparkSession, root: str, day: str) -> list[str]:
    fs, p = _fs(spark, f"{root.rstrip('/')}/{day}")
    return sorted(s.getPath().getName()[: -len(".ndjson")] for s in fs.listStatus(p) if s.getPath().getName().endswith(".ndjson"))


def target_schema(columns: list[tuple[str, int, int | None]]) -> T.StructType:
    """Typed schema of a raw table from its fingerprint: lower-case names, without the lineage columns."""
    return T.StructType.fromDDL(", ".join(f"`{name.lower()}` {_type_of(code, scale)}" for name, code, scale in columns))


def typed_rows(lines: DataFrame, target: T.StructType) -> DataFrame:
    """Types the JSON lines in column ``value``; other columns are kept. Blank lines are skipped.

    A line that is no JSON object, one whose keys differ from the target's upper-case names, and a value that its type
    cannot hold each fail the job that reads the result.
    """
    names = sorted(f.name.upper() for f in target.fields)
    texts = T.StructType([T.StructField(name, T.StringType()) for name in names])
    kept = [c for c in lines.columns if c != "value"]
    keys = F.array_sort(F.json_object_keys("value"))
    wanted = F.array(*map(F.lit, names)).cast("array<string>")
    difference = F.concat(
        F.lit("keys differ from the target; only in the file: "), F.array_join(F.array_except(keys, wanted), ", "),
        F.lit("; only in the target: "), F.array_join(F.array_except(wanted, keys), ", "),
    )
    fault = F.raise_error(F.coalesce(difference, F.lit("a line is no JSON object")))
    checked = F.when(keys == wanted, F.from_json("value", texts, {"mode": "FAILFAST"})).otherwise(fault.cast(texts))
    rows = lines.where(F.trim("value") != "").select(*kept, checked.alias("_row"))

    def typed(field: T.StructField) -> F.Column:
        text = F.col("_row").getItem(field.name.upper())
        value = F.try_to_timestamp(text) if isinstance(field.dataType, T.TimestampType) else text.try_cast(field.dataType)
        wrong = F.concat(F.lit(f"{field.name}: no {field.dataType.simpleString()}: "), text)
        return F.when(text.isNull() | value.isNotNull(), value).otherwise(
            F.raise_error(wrong).cast(field.dataType)
        ).alias(field.name)

    return rows.select(*(typed(f) for f in target.fields), *kept)


def land_snapshot(
    spark: SparkSession,
    snapshot_root: str,
    source_columns: DataFrame,
    raw_root: str,
    loaded_at: dt.datetime,
) -> DataFrame:
    """Land the newest snapshot date into ``raw_root/<raw_table>/snapshot_date=<date>/run=<run>``.

    The target of each table is its fingerprint of that day. The marker ``raw_root/_landed/<date>/<run>`` comes last and
    publishes all tables at once, so a missing table, a renamed key, a malformed line or a value of the wrong type leaves
    what :func:`landed_rows` shows as it was. Files of earlier runs stay. Returns per table the rows landed and the load time."""
    dates = snapshot_dates(spark, snapshot_root)
    if not dates:
        raise SnapshotError(f"no snapshot date under {snapshot_root}")
    day = dates[-1]
    listed = {t: cols for t, cols in day_fingerprint(source_columns, dt.date.fromisoformat(day)).items() if t in SOURCE_TO_RAW}
    present = {t for t in snapshot_tables(spark, snapshot_root, day) if t in SOURCE_TO_RAW}
    if not listed or present != set(listed):
        raise SnapshotError(
            f"nothing landed for {day}: only in the snapshot {sorted(present - set(listed))}; "
            f"only in the fingerprint {sorted(set(listed) - present)}"
        )
    unknown = [(t, c, code) for t, cols in listed.items() for c, code, _ in cols if code not in KNOWN_TYPE_CODES]
    if unknown:
        raise SnapshotError(f"nothing landed for {day}: unknown type codes {unknown}")
    top = raw_root.rstrip("/")
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
    results, written = [], []
    try:
        for source_name, columns in sorted(listed.items()):
            lines = spark.read.text(f"{snapshot_root.rstrip('/')}/{day}/{source_name}.ndjson").select(
                "value", F.lit(loaded_at).cast("timestamp").alias("loaded_at"), F.col("_metadata.file_path").alias("source_blob")
            )
            raw_name = SOURCE_TO_RAW[source_name]
            written.append(_run_folder(top, raw_name, day, run))
            typed_rows(lines, target_schema(columns)).write.parquet(written[-1])
            results.append((raw_name, spark.read.parquet(written[-1]).count(), loaded_at))
        publish_marker(spark, f"{top}/_landed/{day}/{run}")
    except BaseException:
        for folder in written:
            fs, path = _fs(spark, folder)
            fs.delete(path, True)
        raise
    return spark.createDataFrame(results, "table_name string, rows_landed bigint, loaded_at timestamp")


def _run_folder(top: str, raw_name: str, day: str, run: str) -> str:
    return f"{top}/{raw_name}/snapshot_date={day}/run={run}"


def landed_rows(spark: SparkSession, raw_root: str, raw_name: str) -> DataFrame:
    """What the last finished run of each date landed in one raw table, with the columns of all dates."""
    top = raw_root.rstrip("/")
    folders = []
    for day in snapshot_dates(spark, f"{top}/_landed"):
        fs, marks = _fs(spark, f"{top}/_landed/{day}")
        last = max((m.getPath().getName() for m in fs.listStatus(marks)), default="")  # names begin with the time
        folder = _run_folder(top, raw_name, day, last)
        if last and fs.exists(_fs(spark, folder)[1]):  # a table can be missing from some dates
            folders.append(folder)
    if not folders:
        raise SnapshotError(f"a landed table {raw_name} does not exist under {top}")
    return spark.read.option("mergeSchema", "true").parquet(*folders)
