"""Checks that the separately copied raw tables fit together: references whose target landed in time, later, or never."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.time import utc_date
from loanbook.operators.current import current_table
from loanbook.sources.tables import RAW_TABLE_KEYS, Tables

#: Column of a raw table that names a row of another, and that other table.
REFERENCES = (
    ("raw_contracts", "id_prev_contract", "raw_contracts"),
    ("raw_contracts", "contract_state", "raw_contract_states"),
    ("raw_contracts_terms", "contract_id", "raw_contracts"),
    ("raw_contracts_terms", "id_op", "raw_operations"),
    ("raw_subjects", "id_contract", "raw_contracts"),
    ("raw_operations", "deposit_id", "raw_contracts"),
    ("raw_custom_fields_values", "id_field", "raw_dir_custom_fields"),
    ("raw_custom_fields_values", "id_obj", "raw_subjects"),
)
#: Attribute fields of this source table belong to pledged items; the others describe other objects.
ITEM_TABLE = 9


def _references(tables: Tables, table: str, column: str, target: str) -> DataFrame:
    """Counts of one relation per day. References to one target are added up before the join, so that a target which very
    many rows name is one row there."""
    rows = getattr(tables, table)
    if column == "id_obj":
        fields = current_table(tables, "raw_dir_custom_fields", ["id_obj_table"]).where(F.col("id_obj_table") == ITEM_TABLE)
        rows = rows.join(fields.select(F.col("id").alias("id_field")), "id_field", "left_semi")
    first = rows.where(F.col(column).isNotNull()).groupBy(RAW_TABLE_KEYS[table], F.col(column).alias("target")).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    named = first.groupBy("target", utc_date(F.col("loaded_at")).alias("day")).agg(F.count("*").alias("n"))
    landed = getattr(tables, target).groupBy(F.col(RAW_TABLE_KEYS[target]).alias("target")).agg(
        utc_date(F.min("loaded_at")).alias("landed")
    )
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return named.join(landed, "target", "left").groupBy("day").agg(
        F.sum("n").alias("total"), count(F.col("landed") <= F.col("day")).alias("resolved"),
        count(F.col("landed") > F.col("day")).alias("late"), count(F.col("landed").isNull()).alias("missing"),
    ).select(F.lit(f"{table}.{column}").alias("relation"), "day", "total", "resolved", "late", "missing")


def raw_reference_audit(tables: Tables) -> DataFrame:
    """Per relation and day on which references first appeared: how many, and when their targets landed."""
    parts = [_references(tables, *reference) for reference in REFERENCES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
