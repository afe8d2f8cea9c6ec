"""Landing, streaming and gating of source snapshots, on small files written by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook.sources.snapshots import SnapshotError, extract_days, extract_snapshot, land_snapshot, landed_rows, snapshot_dates
from loanbook.sources.tables import Tables
from loanbook.streaming.snapshots import load_folders, stream_table

DAY, LOADED = dt.date(2026, 1, 3), dt.datetime(2026, 1, 4, 9, 0)
COLUMNS = {"CONTRACT_STATES": [("STATE_ID", 8, 0), ("CODE", 37, 0)], "SUBJECTS": [("ID", 8, 0), ("PRICE", 16, -2)]}


def fingerprint(spark, days=(DAY,), columns=COLUMNS):
    rows = [(d, t, n, c, code, 8, s) for d in days for t, cols in columns.items() for n, (c, code, s) in enumerate(cols, 1)]
    return spark.createDataFrame(
        rows, "run_date date, table_name string, position bigint, column_name string, type_code bigint, length bigint, scale bigint"
    )


def snapshot(spark, root, **lines):
    good = {"CONTRACT_STATES": ['{"STATE_ID":1,"CODE":"OPEN"}', "", '{"STATE_ID":2,"CODE":null}'],
            "SUBJECTS": ['{"ID":7,"PRICE":"12.50"}']}
    for table, text in (good | lines).items():
        if text is not None:
            spark.createDataFrame([(x,) for x in text], "value string").coalesce(1).write.text(f"{root}/{DAY}/{table}.ndjson")


def test_a_good_snapshot_lands_and_a_rerun_replaces_it(spark, scratch_dir):
    snapshot(spark, f"{scratch_dir}/in")
    for _ in range(2):
        result = land_snapshot(spark, f"{scratch_dir}/in", fingerprint(spark), f"{scratch_dir}/raw", LOADED)
    assert sorted((r[0], r[1]) for r in result.collect()) == [("raw_contract_states", 2), ("raw_subjects", 1)]
    rows = landed_rows(spark, f"{scratch_dir}/raw", "raw_contract_states").orderBy("state_id").collect()
    assert [(r.state_id, r.code) for r in rows] == [(1, "OPEN"), (2, None)]
    assert str(landed_rows(spark, f"{scratch_dir}/raw", "raw_subjects").first().price) == "12.50"


def test_a_failed_rerun_leaves_the_landed_rows_of_all_tables(spark, scratch_dir):
    snapshot(spark, f"{scratch_dir}/good")
    land_snapshot(spark, f"{scratch_dir}/good", fingerprint(spark), f"{scratch_dir}/raw", LOADED)
    snapshot(spark, f"{scratch_dir}/bad", CONTRACT_STATES=['{"STATE_ID":9,"CODE":"NEW"}'], SUBJECTS=['{"ID":"x","PRICE":"1"}'])
    with pytest.raises(Exception, match="id: no bigint: x"):
        land_snapshot(spark, f"{scratch_dir}/bad", fingerprint(spark), f"{scratch_dir}/raw", LOADED)
    assert {r.state_id for r in landed_rows(spark, f"{scratch_dir}/raw", "raw_contract_states").collect()} == {1, 2}
    assert landed_rows(spark, f"{scratch_dir}/raw", "raw_subjects").count() == 1


@pytest.mark.parametrize("fault", [
    {"SUBJECTS": None},
    {"SUBJECTS": ['{"ID":7,"COST":"12.50"}']},
    {"SUBJECTS": ['{"ID":"seven","PRICE":"12.50"}']},
    {"SUBJECTS": ['{"ID":7,"PRICE"']},
])
def test_a_fault_in_one_table_lands_none(spark, scratch_dir, fault):
    snapshot(spark, f"{scratch_dir}/in", **fault)
    with pytest.raises(Exception):
        land_snapshot(spark, f"{scratch_dir}/in", fingerprint(spark), f"{scratch_dir}/raw", LOADED)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        landed_rows(spark, f"{scratch_dir}/raw", "raw_contract_states")


def test_changed_columns_stop_a_day_but_not_the_next(spark, scratch_dir):
    days = [DAY + dt.timedelta(days=n) for n in range(3)]
    changed = {**COLUMNS, "SUBJECTS": [("ID", 8, 0), ("PRICE", 16, -3)]}
    columns = fingerprint(spark, (days[0], days[2])).union(fingerprint(spark, (days[1],), changed))
    states = spark.createDataFrame([(1, "OPEN", LOADED - dt.timedelta(days=9), "f")], "state_id bigint, code string, loaded_at timestamp, source_blob string")
    items = spark.createDataFrame([], "id bigint, price decimal(19,2), loaded_at timestamp, source_blob string")
    tables = Tables(spark, "").with_tables(source_columns=columns, raw_contract_states=states, raw_subjects=items)
    found = extract_days(tables, days[0], days[2], f"{scratch_dir}/out").orderBy("run_date").collect()
    assert [tuple(r)[1:] for r in found] == [("extracted", 0, 2, 1), ("stopped", 1, 0, 0), ("extracted", 0, 2, 1)]
    assert snapshot_dates(spark, f"{scratch_dir}/out") == [str(days[0]), str(days[2])]
    with pytest.raises(SnapshotError, match="SUBJECTS 2 changed"):
        extract_snapshot(tables, days[1], f"{scratch_dir}/other", drift_gate=True)


def items(spark, n=3000):
    rows = spark.range(n).select("id", (F.col("id") / 4).cast("decimal(19,2)").alias("price"))
    return rows.withColumns({"loaded_at": F.lit(LOADED - dt.timedelta(days=9)), "source_blob": F.lit("f")})


def test_snapshot_files_are_compressed_and_land_as_they_were(spark, scratch_dir):
    columns = fingerprint(spark, columns={"SUBJECTS": COLUMNS["SUBJECTS"]})
    extract_snapshot(Tables(spark, "").with_tables(source_columns=columns, raw_subjects=items(spark)), DAY, f"{scratch_dir}/in")
    files = spark.read.format("binaryFile").load(f"{scratch_dir}/in/{DAY}/SUBJECTS.ndjson").agg(F.sum("length")).first()[0]
    lines = spark.read.text(f"{scratch_dir}/in/{DAY}/SUBJECTS.ndjson").agg(F.sum(F.length("value") + 1)).first()[0]
    assert files < lines / 4
    land_snapshot(spark, f"{scratch_dir}/in", columns, f"{scratch_dir}/raw", LOADED)
    landed = landed_rows(spark, f"{scratch_dir}/raw", "raw_subjects").select("id", "price")
    assert landed.exceptAll(items(spark).select("id", "price")).count() == 0 and landed.count() == 3000


def test_columns_outside_the_fingerprint_are_not_read(spark, scratch_dir):
    raw = items(spark, 5).withColumn("photo", F.raise_error(F.lit("the photo was read")).cast("string"))
    tables = Tables(spark, "").with_tables(source_columns=fingerprint(spark, columns={"SUBJECTS": COLUMNS["SUBJECTS"]}), raw_subjects=raw)
    assert extract_snapshot(tables, DAY, f"{scratch_dir}/in").first().lines == 5


def test_the_stream_lands_compressed_files(spark, scratch_dir):
    raw = items(spark, 5)
    files = raw.select(*load_folders(F.col("loaded_at")), F.col("id").alias("ID"), F.col("price").cast("string").alias("PRICE"))
    files.write.partitionBy("date", "load").option("compression", "gzip").json(f"{scratch_dir}/in/SUBJECTS")
    stream_table(spark, f"{scratch_dir}/in", "raw_subjects", raw.schema, f"{scratch_dir}/raw", f"{scratch_dir}/ck")
    assert spark.read.parquet(f"{scratch_dir}/raw/raw_subjects").drop("source_blob").exceptAll(raw.drop("source_blob")).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/raw/raw_subjects").count() == 5


def test_the_stream_lands_a_late_old_file_and_keeps_every_column(spark, scratch_dir):
    loads = [dt.datetime(2026, 3, 20, 1, 2, 3, 4), dt.datetime(2026, 3, 1, 5)]  # the second is older by weeks
    raw = spark.createDataFrame(
        [(k, f"код {k}", loaded, "f") for loaded in loads for k in range(3)],
        "state_id bigint, code string, loaded_at timestamp, source_blob string",
    )
    for loaded in loads:
        files = raw.where(F.col("loaded_at") == F.lit(loaded)).select(
            *load_folders(F.col("loaded_at")), F.col("state_id").alias("STATE_ID"), F.col("code").alias("CODE")
        )
        files.write.mode("append").partitionBy("date", "load").json(f"{scratch_dir}/in/CONTRACT_STATES")
        for _ in range(2):
            stream_table(spark, f"{scratch_dir}/in", "raw_contract_states", raw.schema, f"{scratch_dir}/raw", f"{scratch_dir}/ck")
    landed = spark.read.parquet(f"{scratch_dir}/raw/raw_contract_states").drop("source_blob")
    expected = raw.drop("source_blob")
    assert landed.exceptAll(expected).count() == expected.exceptAll(landed).count() == 0
