"""Schemas from fingerprints, the landing guard, reconciliation and the loans_raw table, on small tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook.functions.parsing import parse_money
from loanbook.operators import ingest
from loanbook.operators.loans import daily_status_notice
from loanbook.sources.fingerprint import landing_type_guard, raw_schema_from_fingerprint
from loanbook.sources.snapshots import extract_days
from loanbook.sources.tables import Tables
from tests.builders import contract, d, write_tables

COLUMNS = "run_date date, table_name string, position long, column_name string, type_code long, length long, scale long"
DAY = d(3, 1)
RUN_AT = dt.datetime(2026, 3, 3, 9, tzinfo=dt.timezone.utc)


def fingerprint(spark, *codes):
    return spark.createDataFrame([(DAY, "NOTES", k + 1, f"C{k}", code, 8, scale) for k, (code, scale) in enumerate(codes)], COLUMNS)


def test_schema_of_every_type_and_of_an_unknown_one(spark):
    codes = [(7, 0), (16, 0), (16, -5), (12, None), (35, 0), (27, 0), (37, 0)]
    found = raw_schema_from_fingerprint(fingerprint(spark, *codes), DAY).orderBy("position").collect()
    types = ["BIGINT", "BIGINT", "DECIMAL(19,5)", "DATE", "TIMESTAMP", "DOUBLE", "STRING", "TIMESTAMP", "STRING"]
    assert [(r.raw_table, r.spark_type) for r in found] == [("raw_notes", t) for t in types]
    assert [(r.column_name, r.nullable) for r in found[-3:]] == [("c6", True), ("loaded_at", False), ("source_blob", False)]
    with pytest.raises(Exception, match="unknown type code 999 for NOTES.C0"):
        raw_schema_from_fingerprint(fingerprint(spark, (999, 0)), DAY).collect()


def test_guard_reports_both_sides(spark):
    target = spark.createDataFrame([], "c2 date, c0 bigint, c1 string, loaded_at timestamp, source_blob string").schema
    found = landing_type_guard(fingerprint(spark, (7, 0), (12, 0), (12, 0), (999, 0)), {"raw_notes": target}).collect()
    assert {tuple(r)[1:] for r in found} == {
        ("NOTES", "snapshot", "c1", "DATE"), ("NOTES", "target", "c1", "STRING"), ("NOTES", "snapshot", "c3", "UNKNOWN(999)"),
    }


def test_files_are_compared_with_the_rows_landed_from_them(spark, monkeypatch):
    monkeypatch.setattr(ingest, "RAW_TABLE_KEYS", {"raw_contract_states": "state_id"})
    first, again = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = [(1, first, "a"), (2, first, "a"), (1, first, "b"), (2, first, "b"), (2, first, "b"), (1, first, "c"), (1, again, "c")]
    tables = Tables(spark, "none").with_tables(raw_contract_states=spark.createDataFrame(rows, "state_id long, loaded_at timestamp, source_blob string"))
    found = {r.source_blob: (r.file_lines, r.landed_rows, r.loads, r.last_loaded_at, r.matched) for r in ingest.load_reconciliation(tables).collect()}
    assert found == {"a": (2, 2, 1, first, True), "b": (2, 3, 1, first, False), "c": (1, 2, 2, again, False)}


def test_only_the_newest_day_of_loads_is_mapped(spark, scratch_dir):
    loads = [dt.datetime(2026, 3, 1, 23, 59), dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 20)]
    raw = Tables(spark, write_tables(spark, [contract(k, 0, d(1, 1), d(4, k), deposit_sum=150, loaded_at=at) for k, at in enumerate(loads, 1)])).raw_contracts
    newest = ingest.latest_load_rows(raw)
    assert sorted(r.contract_id for r in newest.collect()) == [2, 3]
    mapped = ingest.map_contracts(newest, RUN_AT)
    assert ingest.append_loans_raw(mapped.withColumn("loan_amount", mapped.loan_amount.cast("string")), f"{scratch_dir}/loans") == 2
    stored = spark.read.parquet(f"{scratch_dir}/loans")
    assert stored.schema["loan_amount"].dataType.simpleString() == "decimal(18,2)"
    row = stored.where("contract_id = '2'").first()
    assert (row.loan_amount, row.issue_date, row.due_date, row.client_name, row.renewed) == (Decimal("1.50"), d(1, 1), d(4, 2), None, None)


def test_notice_of_the_first_dated_loan_or_no_append_at_all(spark, scratch_dir):
    rows = [contract(1, 0, d(1, 1), None), contract(3, 0, d(1, 1), d(3, 1)), contract(2, 1, d(1, 1), d(2, 28))]
    found = daily_status_notice(Tables(spark, write_tables(spark, rows)), f"{scratch_dir}/loans", d(3, 3), RUN_AT).first()
    assert (found.contract_id, found.offset_days, found.status, found.recipients, found.appended_rows) == ("2", 3, "overdue", ["manager", "owner"], 3)
    assert found.message == "Loan 2: status overdue, due 2026-02-28"
    undated = Tables(spark, write_tables(spark, rows[:1]))
    with pytest.raises(ValueError, match="due date"):
        daily_status_notice(undated, f"{scratch_dir}/loans", d(3, 3), RUN_AT)
    assert spark.read.parquet(f"{scratch_dir}/loans").count() == 3


def test_a_stopped_day_leaves_its_differences(spark, small, scratch_dir):
    tables = Tables(spark, small)
    days = extract_days(tables, d(11, 1), d(11, 5), scratch_dir).where("outcome = 'stopped'").collect()
    assert days
    for day in days:
        rows = spark.read.parquet(f"{scratch_dir}/_differences/{day.run_date}")
        assert rows.count() == day.differences and {"expected_type", "measured_type"} <= set(rows.columns)


def test_a_price_too_large_for_its_column_is_an_error(spark):
    cells = spark.createDataFrame([("99999999999999999",), ("1" * 60,), ("18000",), ("-5",)], "cell string")
    found = [tuple(r[0]) for r in cells.select(parse_money(F.col("cell"))).collect()]
    assert found == [(None, "too_large"), (None, "too_large"), (Decimal("18000.00"), None), (None, "negative")]
