"""Source column fingerprints: typed raw schemas, drift between run days, and landing guards.

A fingerprint is the list ``(table_name, position, column_name, type_code, length, scale)`` read
from the source system's metadata each run day (a few hundred rows). The checks below are
DataFrame plans over that table; only schema metadata (table names, column types) is ever
built on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.status import date_lit

# Source type codes: integers (7, 8, and 16 with scale 0), decimal (16 with a scale), date (12),
# timestamp (35), double (27) and text (37).
KNOWN_TYPE_CODES = (7, 8, 12, 16, 27, 35, 37)


def spark_type(type_code: Column, scale: Column) -> Column:
    """Spark SQL type name of a source column; NULL for an unknown code."""
    s = F.coalesce(scale, F.lit(0))
    return (
        F.when(type_code.isin(7, 8), F.lit("BIGINT"))
        .when((type_code == 16) & (s == 0), F.lit("BIGINT"))
        .when(type_code == 16, F.concat(F.lit("DECIMAL(19,"), (-s).cast("string"), F.lit(")")))
        .when(type_code == 12, F.lit("DATE"))
        .when(type_code == 35, F.lit("TIMESTAMP"))
        .when(type_code == 27, F.lit("DOUBLE"))
        .when(type_code == 37, F.lit("STRING"))
    )


def raw_table_name(table_name: Column) -> Column:
    return F.concat(F.lit("raw_"), F.lower(table_name))


def raw_schema_from_fingerprint(source_columns: DataFrame, run_date: dt.date) -> DataFrame:
    """Typed raw schema of every table measured on ``run_date``: its columns in position order,
    then the two required lineage columns. An unknown type code fails the job, naming the table,
    column and code."""
    day = source_columns.where(F.col("run_date") == date_lit(run_date)).distinct()
    typ = spark_type(F.col("type_code"), F.col("scale"))
    checked = F.when(
        typ.isNull(),
        F.raise_error(F.format_string("unknown type code %s for %s.%s", F.col("type_code").cast("string"),
                                      F.col("table_name"), F.col("column_name"))),
    ).otherwise(typ)
    cols = day.select(
        raw_table_name(F.col("table_name")).alias("raw_table"),
        F.col("position"),
        F.lower(F.col("column_name")).alias("column_name"),
        checked.cast("string").alias("spark_type"),
        F.lit(True).alias("nullable"),
    )
    counts = day.groupBy(raw_table_name(F.col("table_name")).alias("raw_table")).agg(F.count(F.lit(1)).alias("_n"))
    lineage = counts.select(
        "raw_table",
        F.inline(F.array(
            F.struct((F.col("_n") + 1).alias("position"), F.lit("loaded_at").alias("column_name"),
                     F.lit("TIMESTAMP").alias("spark_type"), F.lit(False).alias("nullable")),
            F.struct((F.col("_n") + 2).alias("position"), F.lit("source_blob").alias("column_name"),
                     F.lit("STRING").alias("spark_type"), F.lit(False).alias("nullable")),
        )),
    )
    return cols.unionByName(lineage)


def fingerprint_drift(source_columns: DataFrame) -> DataFrame:
    """Every difference between each later run day's fingerprint and the first day's, position by
    position (NULL equals NULL); a baseline table missing on a day gives one 'empty' row."""
    # A fingerprint row may have been stored twice; copies are identical.
    source_columns = source_columns.distinct()
    first = source_columns.select(F.min("run_date")).scalar()
    cols = ["column_name", "type_code", "length", "scale"]
    base = source_columns.where(F.col("run_date") == first).select(
        "table_name", "position", *[F.col(c).alias(f"e_{c}") for c in cols]
    )
    later = source_columns.where(F.col("run_date") > first)
    later = later.join(base.select("table_name").distinct(), "table_name", "left_semi")
    present = later.select("run_date", "table_name").distinct()
    expected = present.join(base, "table_name", "inner")
    measured = later.select("run_date", "table_name", "position", *[F.col(c).alias(f"m_{c}") for c in cols])
    both = expected.join(measured, ["run_date", "table_name", "position"], "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"e_{c}").eqNullSafe(F.col(f"m_{c}"))
    has_e = F.col("e_column_name").isNotNull() | F.col("e_type_code").isNotNull()
    has_m = F.col("m_column_name").isNotNull() | F.col("m_type_code").isNotNull()
    diffs = both.where(~same).select(
        "run_date",
        "table_name",
        "position",
        F.when(has_e & has_m, "changed").when(has_m, "added").otherwise("removed").alias("kind"),
        F.col("e_column_name").alias("expected_name"),
        F.col("e_type_code").alias("expected_type"),
        F.col("e_length").alias("expected_length"),
        F.col("e_scale").alias("expected_scale"),
        F.col("m_column_name").alias("measured_name"),
        F.col("m_type_code").alias("measured_type"),
        F.col("m_length").alias("measured_length"),
        F.col("m_scale").alias("measured_scale"),
    )
    baseline_tables = base.select(F.collect_set("table_name")).scalar()
    per_day = source_columns.where(F.col("run_date") > first).groupBy("run_date").agg(
        F.collect_set("table_name").alias("_present")
    )
    missing = per_day.select("run_date", F.explode(F.array_except(baseline_tables, F.col("_present"))).alias("table_name"))
    null_long = F.lit(None).cast("bigint")
    null_str = F.lit(None).cast("string")
    empty = missing.select(
        "run_date", "table_name", null_long.alias("position"), F.lit("empty").alias("kind"),
        null_str.alias("expected_name"), null_long.alias("expected_type"), null_long.alias("expected_length"),
        null_long.alias("expected_scale"), null_str.alias("measured_name"), null_long.alias("measured_type"),
        null_long.alias("measured_length"), null_long.alias("measured_scale"),
    )
    return diffs.unionByName(empty)


def type_name(dtype: T.DataType) -> str:
    """Spark SQL name of a raw column type, as the guard compares it."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "BIGINT"
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    if isinstance(dtype, T.DateType):
        return "DATE"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "DOUBLE"
    if isinstance(dtype, T.StringType):
        return "STRING"
    return dtype.simpleString().upper()


def target_pairs(schema: T.StructType, lineage: tuple[str, ...] = ("loaded_at", "source_blob")) -> list[tuple[str, str]]:
    return [(f.name.lower(), type_name(f.dataType)) for f in schema.fields if f.name.lower() not in lineage]


def landing_type_guard(source_columns: DataFrame, targets: Mapping[str, T.StructType]) -> DataFrame:
    """Per run day and raw table: ``(column, type)`` pairs found on exactly one side, the day's
    fingerprint ('snapshot') or the raw table ('target'). Order, nullability and length are
    ignored; unknown codes map to ``UNKNOWN(<code>)``.

    ``targets`` maps raw table names to their schemas; rows name the source table (upper case). Each day's fingerprint is gathered into
    one array (it has one entry per source column), and the comparison is array set algebra.
    """
    typ = F.coalesce(
        spark_type(F.col("type_code"), F.col("scale")),
        F.concat(F.lit("UNKNOWN("), F.col("type_code").cast("string"), F.lit(")")),
    )
    per_day = source_columns.distinct().groupBy("run_date").agg(
        F.collect_list(
            F.struct(raw_table_name(F.col("table_name")).alias("t"), F.lower(F.col("column_name")).alias("c"), typ.alias("y"))
        ).alias("_fp")
    )
    checks = []
    for table, schema in sorted(targets.items()):
        snap = F.array_distinct(F.transform(
            F.filter(F.col("_fp"), lambda e: e["t"] == table),
            lambda e: F.struct(e["c"].alias("column_name"), e["y"].alias("spark_type")),
        ))
        target = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(y).alias("spark_type")) for c, y in target_pairs(schema)
        ])
        side_rows = F.concat(
            F.transform(F.array_except(snap, target), lambda e: F.struct(
                F.lit("snapshot").alias("side"), e["column_name"].alias("column_name"), e["spark_type"].alias("spark_type"))),
            F.transform(F.array_except(target, snap), lambda e: F.struct(
                F.lit("target").alias("side"), e["column_name"].alias("column_name"), e["spark_type"].alias("spark_type"))),
        )
        source_name = F.lit(table[len("raw_"):].upper())
        checks.append(F.transform(side_rows, lambda e: F.struct(
            source_name.alias("table_name"), e["side"].alias("side"), e["column_name"].alias("column_name"),
            e["spark_type"].alias("spark_type"))))
    return per_day.select("run_date", F.inline(F.flatten(F.array(*checks))))
