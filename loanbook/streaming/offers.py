"""Which buyer offers still wait for a decision, kept up to date from the event log as a stream.

Spark's state store holds one row per loan and offer: when the offer came in, its amount, and whether an acknowledged
decision names it. All three only ever move one way (earliest, greatest, once true), so late rows, copies and the order of
arrival change nothing, and no watermark has to drop anything. Each micro-batch writes the rows it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.streaming.events import EVENT_SCHEMA

PAYLOAD = "offer_id string, amount decimal(18,2), acknowledged string"


def offer_states(events: DataFrame) -> DataFrame:
    """Per loan and offer: ``received``, ``amount`` and ``decided``. Events with an unreadable payload are skipped."""
    received = F.col("event_type") == "OFFER_RECEIVED"
    decided = (F.col("event_type") == "DECISION_MADE") & (F.lower("p.acknowledged") == "true")
    named = events.select(
        "contract_id", "event_type", "timestamp", F.from_json("payload", PAYLOAD).alias("p")
    ).where(F.col("p.offer_id").isNotNull() & (received | decided))
    return named.groupBy("contract_id", F.col("p.offer_id").alias("offer_id")).agg(
        F.min(F.when(received, F.col("timestamp"))).alias("received"),
        F.max(F.when(received, F.col("p.amount"))).alias("amount"),
        F.max(decided).alias("decided"),
        F.max(received).alias("offered"),
    )


def waiting_offers(states: DataFrame) -> DataFrame:
    """Per loan with an offer: ``offers``, how many are ``waiting``, the best of those and since when one waits."""
    waits = ~F.col("decided")
    return states.where("offered").groupBy("contract_id").agg(
        F.count("*").alias("offers"),
        F.count_if(waits).alias("waiting"),
        F.max(F.when(waits, F.col("amount"))).alias("best_waiting"),
        F.min(F.when(waits, F.col("received"))).alias("waiting_since"),
    )


def follow_offers(spark: SparkSession, source_dir: str, sink_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Read the event-log files that are new in ``source_dir`` and stop; a later call resumes from ``checkpoint``.

    A micro-batch that is run again after a failure replaces what it wrote before."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFileAge", "36500d")  # late files count too
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{sink_path}/batch={batch}")

    query = offer_states(reader.parquet(source_dir)).writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True).start()
    query.awaitTermination()


def stored_waiting_offers(spark: SparkSession, sink_path: str) -> DataFrame:
    """The waiting offers by all that the stream has written. Of an offer's rows the newest has seen the most."""
    latest = spark.read.parquet(sink_path).groupBy("contract_id", "offer_id").agg(
        F.max_by(F.struct("received", "amount", "decided", "offered"), "batch").alias("s")
    )
    return waiting_offers(latest.select("contract_id", "offer_id", "s.*"))
