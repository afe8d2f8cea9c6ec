"""Merged views against views rebuilt from the whole load history."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanbook.operators import view_merge
from loanbook.operators.current import latest_per_key
from loanbook.sources.tables import RAW_TABLE_KEYS, Tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_views_equal_those_of_the_whole_history(spark, small, scratch_dir):
    tables = Tables(spark, small)
    view_merge.store_views(tables, scratch_dir, dt.date(2026, 12, 24))
    report = view_merge.merge_new_loads(tables, scratch_dir, dt.date(2026, 12, 24)).collect()
    for name, key in RAW_TABLE_KEYS.items():
        view = view_merge.read_view(spark, scratch_dir, name)
        assert same(view, latest_per_key(getattr(tables, name), key).select(view.columns)), name
        loads = [r for r in report if r.table_name == name]
        rows = getattr(tables, name).where("loaded_at >= '2026-12-25'").groupBy("loaded_at").agg(F.count_distinct(key).alias("n"))
        assert {r.loaded_at: r.new_keys + r.changed_keys + r.same_keys for r in loads} == {r.loaded_at: r.n for r in rows.collect()}
        assert max(loads, key=lambda r: r.loaded_at).view_rows == view.count()


def test_late_and_repeated_loads_and_a_failed_merge(spark, scratch_dir):
    at = lambda day: dt.datetime(2026, 3, day)
    schema = "state_id long, code string, sort_order long, loaded_at timestamp, source_blob string"
    rows = [(1, "A", 1, at(2), "x"), (2, None, 1, at(2), "x")]
    later = [(1, "A", 1, at(4), "y"), (2, "B", None, at(4), "y"), (2, "B", None, at(4), "y"), (3, "C", 1, at(4), "y"), (None, "D", 1, at(4), "y")]
    late = [(1, "old", 1, at(1), "z"), (4, "E", 1, at(1), "z")]
    tables = Tables(spark, "none").with_tables(raw_contract_states=spark.createDataFrame(rows + later + late, schema))
    name, first = "raw_contract_states", view_merge._next_path(spark, scratch_dir, "raw_contract_states")
    nothing = F.array().cast("array<struct<loaded_at:timestamp,outcome:string>>")
    spark.createDataFrame(rows, schema).withColumn(view_merge.MERGED, nothing).write.parquet(first)

    def merge(day):
        r = view_merge.merge_loads(tables, scratch_dir, name, F.col("loaded_at") == F.lit(at(day))).first()
        return r.new_keys, r.changed_keys, r.same_keys, r.view_rows

    assert merge(4) == (1, 1, 1, 3)
    after = view_merge.read_view(spark, scratch_dir, name)
    assert merge(4) == (0, 0, 3, 3)  # merged again
    assert same(view_merge.read_view(spark, scratch_dir, name), after)
    assert merge(1) == (1, 1, 0, 4)  # late
    codes = {r.state_id: r.code for r in view_merge.read_view(spark, scratch_dir, name).collect()}
    assert codes == {1: "A", 2: "B", 3: "C", 4: "E"}
    os.makedirs(os.path.join(scratch_dir, name, "9"))  # what a merge leaves that failed while writing
    assert view_merge.read_view(spark, scratch_dir, name).count() == 4
    assert view_merge._next_path(spark, scratch_dir, name).endswith("/10")


@pytest.mark.parametrize("day", [dt.date(2026, 9, 1), dt.date(2026, 12, 31)])
def test_the_base_day_does_not_matter(spark, small, scratch_dir, day):
    tables = Tables(spark, small)
    view_merge.store_views(tables, scratch_dir, day)
    view_merge.merge_new_loads(tables, scratch_dir, day)
    view = view_merge.read_view(spark, scratch_dir, "raw_contracts")
    assert same(view, latest_per_key(tables.raw_contracts, "contract_id").select(view.columns))
