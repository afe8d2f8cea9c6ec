"""Deals rows to shards along a Hilbert curve through several metadata dimensions.

Neighbours on the curve are alike in every dimension at once, so each shard covers a small box of the metadata and a
reader that filters on any of the dimensions can skip most files. Runs of the curve are cut so that shards differ by at
most one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column

#: Levels per dimension are 2 ** BITS.
BITS = 6

#: Rows of one cell of the curve are ranked in this many parts, so that a cell with a large share of all rows is split.
CELL_PARTS = 256


def category_level(value: Column) -> Column:
    """A level for a name; null has one of its own kind."""
    return F.pmod(F.xxhash64(value), F.lit(1 << BITS)).cast("int")


def size_level(value: Column) -> Column:
    """A level for a count or size, three to every doubling."""
    return F.least(F.lit((1 << BITS) - 1), F.floor(3 * F.log2(F.coalesce(value, F.lit(0)) + 1))).cast("int")


def curve_table(dimensions: int) -> tuple[list[int], list[int]]:
    """The curve as a machine that reads one bit of every dimension at a time.

    A state is the corner where the curve enters a sub-cube and the direction it leaves by; entry ``state * 2**n + bits``
    gives the next state and the digit of the curve index.
    """
    n, corners = dimensions, 1 << dimensions
    turn = lambda x, k: (x << k % n | x >> (n - k % n)) & (corners - 1)
    gray = lambda x: x ^ x >> 1
    rank = {gray(x): x for x in range(corners)}
    entry = lambda w: 0 if w == 0 else gray(2 * ((w - 1) // 2))
    trailing = lambda x: (~x & (x + 1)).bit_length() - 1  # ones at the end of x
    leaving = lambda w: 0 if w == 0 else trailing(w - 1 if w % 2 == 0 else w) % n
    states, digits = [], []
    for corner in range(corners):
        for direction in range(n):
            for bits in range(corners):
                w = rank[turn(bits ^ corner, n - (direction + 1) % n)]
                states.append((corner ^ turn(entry(w), direction + 1)) * n + (direction + leaving(w) + 1) % n)
                digits.append(w)
    return states, digits


def curve_index(levels: list[Column]) -> Column:
    """Place on the curve of a cell given by its level in each dimension."""
    n = len(levels)
    states, digits = (F.array(*map(F.lit, table)) for table in curve_table(n))

    def step(state: Column, bit: Column) -> Column:
        bits = sum((F.getbit(level, bit).cast("int") * (1 << k) for k, level in enumerate(levels)), F.lit(0))
        at = state["state"] * (1 << n) + bits
        return F.struct(F.get(states, at).alias("state"), (state["index"] * (1 << n) + F.get(digits, at)).alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.sequence(F.lit(BITS - 1), F.lit(0), F.lit(-1)), start, step)["index"]


def hilbert_shards(
    documents: DataFrame,
    shards: int,
    names: tuple[str, ...] = ("lang", "source"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: the id, ``size`` (bytes of the text plus 16), ``text_crc32``, ``place`` on the curve, ``shard`` and
    ``slot`` (from 0 in each shard).

    The dimensions are the columns ``names`` and the size. A null text has no bytes; null names are a value like others.
    Shards hold equal numbers of rows, or one more; with fewer rows than shards some are empty.
    """
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    size = F.octet_length(text).cast("long") + 16
    levels = [*(category_level(column(name)) for name in names), size_level(size)]
    rows = documents.select(
        column(id_column).alias("id"),
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        *(level.alias(f"level{k}") for k, level in enumerate(levels)),
        F.pmod(F.xxhash64(column(id_column)), F.lit(CELL_PARTS)).cast("int").alias("part"),
    )
    cell = [f"level{k}" for k in range(len(levels))]
    parts = rows.groupBy(*cell, "part").agg(F.count("*").alias("n"))
    # there are at most 2 ** (BITS * dimensions) cells, whatever the number of rows
    order = Window.orderBy("place")
    cells = (
        parts.groupBy(*cell).agg(F.sum("n").alias("n"))
        .withColumn("place", curve_index([F.col(name) for name in cell]))
        .select(
            *cell, "place",
            (F.sum("n").over(order) - F.col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"),
        )
    )
    within = Window.partitionBy(*cell).orderBy("part")
    starts = parts.withColumn("ahead", F.sum("n").over(within) - F.col("n")).drop("n").join(cells, cell)
    rank = F.col("before") + F.col("ahead") + F.row_number().over(
        Window.partitionBy(*cell, "part").orderBy("id", "crc", "size")
    ) - 1
    # names of cells are never null, so the join keeps every row
    ranked = rows.join(starts, [*cell, "part"]).withColumn("rank", rank)
    return ranked.withColumn("shard", _whole(F.col("rank") * shards, F.col("total")).cast("int")).select(
        F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), "place", "shard",
        (F.col("rank") - _whole(F.col("shard") * F.col("total") + (shards - 1), F.lit(shards))).alias("slot"),
    )


def _whole(a: Column, b: Column) -> Column:
    """Whole-number quotient, exact where floating-point division is not."""
    return F.call_function("div", a, b)


def write_shards(rows: DataFrame, shards: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Writes ``rows`` as one folder per shard, in the order of the curve. Ids must be unique."""
    placed = rows.join(shards.select(column(id_column), "shard", "slot"), id_column)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
