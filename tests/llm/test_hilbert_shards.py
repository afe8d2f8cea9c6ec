from pyspark.sql import functions as F

from loanbook.llm.hilbert_shards import BITS, curve_index, hilbert_shards, write_shards


def test_neighbours_on_the_curve_differ_by_one_step(spark):
    n = 1 << BITS
    cells = spark.range(n * n).selectExpr(f"cast(id % {n} as int) x", f"cast(id div {n} as int) y")
    rows = sorted((r.i, r.x, r.y) for r in cells.withColumn("i", curve_index([F.col("x"), F.col("y")])).collect())
    assert [i for i, _, _ in rows] == list(range(n * n))
    assert all(abs(a[1] - b[1]) + abs(a[2] - b[2]) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_equal_and_slots_gapless(spark, documents, scratch_dir):
    texts = ["", None, "é" * 40, *("word " * (k % 50) for k in range(200)), *["copy"] * 150]
    rows = documents([*enumerate(texts), (5, "word " * 2), (None, None)])
    found = hilbert_shards(rows, 7, names=("id", "text")).collect()
    assert len(found) == len(texts) + 2
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert (by_id[1].size, by_id[1].text_crc32) == (16, 0) and by_id[2].size == 96

    unique = documents(list(enumerate(texts)))
    write_shards(unique, hilbert_shards(unique, 7, names=("id",)), f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").groupBy("shard").count().count() == 7


def test_few_rows_and_none(documents):
    assert hilbert_shards(documents([]), 4, names=()).count() == 0
    assert {(r.shard, r.slot) for r in hilbert_shards(documents([(1, "a")]), 4, names=()).collect()} == {(0, 0)}
