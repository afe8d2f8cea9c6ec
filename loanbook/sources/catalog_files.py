"""Vehicle catalog sheets from CSV files, as people save them from a spreadsheet.

A folder holds one file per upload, named ``<upload_id>.csv``. Quoted cells may hold commas, quotes and line breaks, so a
record can span several lines; records are numbered as the spreadsheet numbers its rows, blank ones included.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.text import strip_ws
from loanbook.functions.time import utc_timestamp_lit
from loanbook.operators.catalog import CLIENT, EXPECTED_HEADER, header_check

SHEET_COLUMNS = ("make", "model", "liquidity", "ltv_max", "buyout_base", "comment")


def csv_records(text: str) -> list[list[str]]:
    """The cells of every record; a blank record has none."""
    csv.field_size_limit(1 << 30)  # comments may be long
    return list(csv.reader(io.StringIO(text, newline="")))


def read_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """``upload_id``, ``line_no`` (from 1) and ``cells`` of every record of every CSV file in ``folder``. A file is one
    upload of a few thousand lines at most; the files are spread over the tasks. A file of no bytes has no records."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select(
        F.regexp_extract("path", r"([^/]*)\.csv$", 1).alias("upload_id"), F.decode("content", "UTF-8").alias("value")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for upload, text in zip(*(column.to_pylist() for column in batch.columns)):
                records = csv_records(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([upload] * len(records)), pa.array(range(1, len(records) + 1), pa.int64()),
                     pa.array(records, pa.list_(pa.string()))],
                    names=["upload_id", "line_no", "cells"],
                )

    return files.mapInArrow(read, "upload_id string, line_no bigint, cells array<string>")


def as_catalog_sheet(records: DataFrame, uploaded_at: dt.datetime, source: str = CLIENT) -> DataFrame:
    """The records with the further columns that the catalog import reads."""
    return records.select(
        "upload_id", F.lit(source).alias("source"), utc_timestamp_lit(uploaded_at).alias("uploaded_at"), "line_no", "cells"
    )


def refused_files(records: DataFrame) -> DataFrame:
    """Each file whose first six cells are not the expected header: ``upload_id``, ``expected_header``, ``found_header``."""
    return header_check(records).where(~F.coalesce("header_ok", F.lit(False))).select(
        "upload_id", F.lit(", ".join(EXPECTED_HEADER)).alias("expected_header"), F.col("header_found").alias("found_header")
    )


def accepted_lines(records: DataFrame) -> DataFrame:
    """The lines with a non-blank cell of all files with the expected header: the number in the file and six trimmed
    cells, '' where the record is shorter."""
    lines = records.where("line_no > 1").withColumn("cells", F.transform("cells", lambda c: F.coalesce(strip_ws(c), F.lit(""))))
    cells = [F.coalesce(F.get("cells", F.lit(k)), F.lit("")).alias(name) for k, name in enumerate(SHEET_COLUMNS)]
    known = header_check(records).where("header_ok").select("upload_id")
    return lines.where(F.exists("cells", lambda c: c != "")).join(known, "upload_id", "left_semi").select("upload_id", "line_no", *cells)
