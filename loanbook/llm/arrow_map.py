"""Runs numpy code over the texts of a table, one slice of whole texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanbook.llm.words import SLICE_BYTES, Texts, text_slices


def column(name: str):
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_texts(
    df: DataFrame,
    id_column: str,
    text_column: str,
    compute: Callable[[Texts], list],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """One row per row of ``df``: its id, then the columns ``schema`` that ``compute`` gives for a slice of texts.

    Only the id and the text leave the table, so other columns may have any names. A null text is an empty text.
    """
    source = df.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text"))
    fields = StructType.fromDDL(schema).fields
    out = StructType([StructField(id_column, source.schema["id"].dataType), *fields])
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), slice_bytes):
                ids = batch.column(0).slice(part.first_row, len(part))
                arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part)]
                yield pa.RecordBatch.from_arrays([ids, *arrays], names=names)

    return source.mapInArrow(run, out)
