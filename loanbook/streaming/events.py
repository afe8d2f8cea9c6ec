"""The event log as a stream: each idempotency key is emitted once, across restarts.

Each micro-batch is deduplicated on the key and anti-joined against the keys already in the
sink, then appended; the sink itself is the state. That keeps the result exact for rows that
arrive days late (a watermark would drop them) and makes a replayed micro-batch harmless: its
keys are already in the sink, so it appends nothing. The anti-join reads only the sink's key
column of the key dates present in the batch (the sink is partitioned by key date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("contract_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("idempotency_key", T.StringType()),
])

EMITTED_COLUMNS = ("idempotency_key", "contract_id", "event_type", "event_id", "timestamp")


def key_date(key: F.Column) -> F.Column:
    """The date part of an idempotency key (its third field)."""
    return F.split(key, r"\|").getItem(2)


def _sink_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def first_per_key(batch: DataFrame) -> DataFrame:
    """One row per key within a batch: the earliest (timestamp, event_id)."""
    return (
        batch.where(F.col("idempotency_key").isNotNull())
        .groupBy("idempotency_key")
        .agg(F.min_by(F.struct("contract_id", "event_type", "event_id", "timestamp"),
                      F.struct("timestamp", "event_id")).alias("_e"))
        .select("idempotency_key", "_e.*")
        .withColumn("key_date", key_date(F.col("idempotency_key")))
    )


def emit_new_keys(batch: DataFrame, sink_path: str) -> None:
    """Append the batch's keys that the sink does not hold yet."""
    spark = batch.sparkSession
    fresh = first_per_key(batch)
    if _sink_exists(spark, sink_path):
        days = [r[0] for r in fresh.select("key_date").distinct().collect()]
        seen = (
            spark.read.parquet(sink_path)
            .where(F.col("key_date").isin(days))
            .select(F.col("idempotency_key").alias("_seen"))
        )
        fresh = fresh.join(seen, fresh["idempotency_key"] == seen["_seen"], "left_anti")
    fresh.write.mode("append").partitionBy("key_date").parquet(sink_path)


def stream_new_events(spark: SparkSession, source_dir: str, sink_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Run the event-log stream over the files now in ``source_dir`` and stop (available-now
    trigger); a later call resumes from ``checkpoint``."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFileAge", "36500d")  # late files count too
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir)
    query = (
        events.writeStream.foreachBatch(lambda df, _epoch: emit_new_keys(df, sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def emitted_events(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(*EMITTED_COLUMNS)
