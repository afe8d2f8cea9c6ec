"""Lifecycle alerts, status changes, idempotent event logging, freshness and the daily digest.

Every event carries an idempotency key ``contract_id|event_type|YYYY-MM-DD``; offer and
decision events append ``|offer_id``. A key is logged once: new candidates are anti-joined
against the log, restricted to keys of the run date (the date is part of the key, so the
restriction is exact and keeps the join small however long the log grows).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.status import date_lit, loan_status, offset_days
from loanbook.functions.time import utc_date
from loanbook.operators.loans import canonical_loans
from loanbook.policy import DEFAULT_POLICY, Policy
from loanbook.storage import settled
from loanbook.sources.tables import RAW_TABLE_KEYS, Tables

# Day-offset rules of the lifecycle messages: (first offset, last offset, event type, kind,
# recipients in order, only when the loan has no offer yet).
LIFECYCLE_RULES: tuple[tuple[int, int, str, str, tuple[str, ...], bool], ...] = (
    (-6, 1, "ALERT_SENT", "attention", ("manager",), False),
    (2, 2, "ALERT_SENT", "overdue", ("manager", "owner"), False),
    (16, 16, "PRE_MARKETING_START", "pre_marketing", ("assessor", "owner"), False),
    (32, 32, "REALIZATION_START", "realization", ("assessor", "owner"), False),
    (39, 39, "ALERT_SENT", "no_offers", ("owner", "assessor"), True),
    (46, 46, "ALERT_SENT", "recommend_cut_5pct", ("owner",), False),
    (62, 62, "ALERT_SENT", "summary", ("owner",), False),
)


def idempotency_key(contract_id: Column, event_type: Column, day: Column) -> Column:
    return F.concat_ws("|", contract_id.cast("string"), event_type, F.date_format(day, "yyyy-MM-dd"))


def lifecycle_alerts(tables: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY,
                     rules=LIFECYCLE_RULES) -> DataFrame:
    """Candidate lifecycle messages for ``as_of``: at most one per loan, by its day offset."""
    loans = canonical_loans(tables, as_of, policy).where(F.col("due_date").isNotNull()).select(
        "contract_id", "offset_days"
    )
    offered = (
        tables.offers.where(F.col("offer_date") <= date_lit(as_of))
        .select(F.col("contract_id").alias("_offer_cid"))
        .distinct()
    )
    loans = loans.join(offered, loans["contract_id"].cast("string") == offered["_offer_cid"], "left")
    no_offer = F.col("_offer_cid").isNull()
    o = F.col("offset_days")
    rule = F.lit(None).cast("struct<event_type:string,kind:string,recipients:array<string>>")
    for lo, hi, event_type, kind, recipients, needs_no_offer in reversed(rules):
        cond = o.between(lo, hi)
        if needs_no_offer:
            cond = cond & no_offer
        value = F.struct(
            F.lit(event_type).alias("event_type"),
            F.lit(kind).alias("kind"),
            F.array(*[F.lit(r) for r in recipients]).alias("recipients"),
        )
        rule = F.when(cond, value).otherwise(rule)
    hits = loans.select("contract_id", rule.alias("_r")).where(F.col("_r").isNotNull())
    return hits.select(
        F.col("contract_id").cast("string").alias("contract_id"),
        F.col("_r.event_type").alias("event_type"),
        F.col("_r.kind").alias("kind"),
        F.col("_r.recipients").alias("recipients"),
        idempotency_key(F.col("contract_id"), F.col("_r.event_type"), date_lit(as_of)).alias("idempotency_key"),
    )


def status_change_events(tables: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open loans whose status on ``as_of`` differs from the day before."""
    loans = canonical_loans(tables, as_of, policy).where(F.col("due_date").isNotNull())
    before = loan_status(offset_days(date_lit(as_of - dt.timedelta(days=1)), "due_date"), policy)
    return (
        loans.select("contract_id", before.alias("old_status"), F.col("status").alias("new_status"))
        .where(F.col("old_status") != F.col("new_status"))
        .select(
            F.col("contract_id").cast("string").alias("contract_id"),
            "old_status",
            "new_status",
            F.lit("STATUS_CHANGE").alias("event_type"),
            idempotency_key(F.col("contract_id"), F.lit("STATUS_CHANGE"), date_lit(as_of)).alias("idempotency_key"),
        )
    )


def candidate_events(tables: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All candidate events of a day, one row per key: ``idempotency_key, contract_id, event_type,
    payload``."""
    life = lifecycle_alerts(tables, as_of, policy).select(
        "idempotency_key", "contract_id", "event_type",
        F.to_json(F.struct("kind", F.array_join("recipients", ",").alias("recipients"))).alias("payload"),
    )
    change = status_change_events(tables, as_of, policy).select(
        "idempotency_key", "contract_id", "event_type",
        F.to_json(F.struct(F.col("old_status").alias("from"), F.col("new_status").alias("status"))).alias("payload"),
    )
    both = life.unionByName(change)
    return both.groupBy("idempotency_key").agg(
        F.min_by(F.struct("contract_id", "event_type", "payload"), F.col("event_type")).alias("_c")
    ).select("idempotency_key", "_c.*")


def logged_keys_of_day(log: DataFrame, day: dt.date) -> DataFrame:
    """Keys in the log whose date part is ``day`` (a superset of any key a candidate of that day
    can equal)."""
    return log.where(F.col("idempotency_key").contains("|" + day.isoformat())).select(
        F.col("idempotency_key").alias("_logged")
    ).distinct()


def new_events(candidates: DataFrame, log: DataFrame, day: dt.date) -> DataFrame:
    """Candidates whose key is not yet in the log."""
    logged = logged_keys_of_day(log, day)
    return candidates.join(logged, candidates["idempotency_key"] == logged["_logged"], "left_anti")


def event_rows(new: DataFrame, run_at: dt.datetime, actor: str = "system") -> DataFrame:
    """Event-log rows for new events: a fresh id (derived from key and run time), the run time,
    the actor and the payload; partition column ``event_date``."""
    ts = F.to_timestamp(F.lit(run_at.isoformat()))
    return new.select(
        F.concat(F.lit("evt-"), F.sha2(F.concat_ws("|", "idempotency_key", F.lit(run_at.isoformat())), 256))
        .alias("event_id"),
        ts.alias("timestamp"),
        "contract_id",
        "event_type",
        "payload",
        F.lit(actor).alias("actor"),
        "idempotency_key",
    ).withColumn("event_date", utc_date(F.col("timestamp")))


def append_events(rows: DataFrame, log_path: str) -> None:
    """Append to the event log, partitioned by event date and clustered by contract."""
    (
        rows.hint("rebalance", "event_date")
        .sortWithinPartitions("event_date", "contract_id")
        .write.mode("append")
        .partitionBy("event_date")
        .parquet(log_path)
    )


def compact_events(log: DataFrame) -> DataFrame:
    """One whole row of the log per idempotency key, with its ``event_date``: an acknowledged decision before any other
    row, then the earliest, then the smallest id. Compacting the result again changes nothing."""
    acknowledged = (F.col("event_type") == "DECISION_MADE") & (F.get_json_object("payload", "$.acknowledged") == "true")
    order = F.struct(F.when(acknowledged, 0).otherwise(1), "timestamp", "event_id")
    columns = [c for c in log.columns if c != "event_date"]
    best = log.groupBy("idempotency_key").agg(F.min_by(F.struct(*columns), order).alias("event"))
    return best.select("event.*").withColumn("event_date", utc_date(F.col("timestamp")))


def data_freshness(tables: Tables, now: dt.datetime, stale_after_hours: float = DEFAULT_POLICY.stale_after_hours,
                   table_names: Sequence[str] = tuple(RAW_TABLE_KEYS)) -> DataFrame:
    """Per raw table and overall ('ALL', governed by the oldest table): last load at or before
    ``now``, hours since it, and whether that exceeds the staleness limit."""
    now_col = F.to_timestamp(F.lit(now.isoformat()))
    parts = [
        getattr(tables, name).where(F.col("loaded_at") <= now_col).agg(F.max("loaded_at").alias("last_loaded_at"))
        .select(F.lit(name).alias("table_name"), "last_loaded_at")
        for name in table_names
    ]
    per_table = parts[0]
    for p in parts[1:]:
        per_table = per_table.unionByName(p)
    everything = Window.partitionBy(F.lit(1))
    # Seven rows: the unpartitioned window is trivially small.
    oldest = F.when(F.count_if(F.col("last_loaded_at").isNull()).over(everything) == 0,
                    F.min("last_loaded_at").over(everything))
    all_row = per_table.select(F.lit("ALL").alias("table_name"), oldest.alias("last_loaded_at")).limit(1)
    rows = per_table.unionByName(all_row)
    hours = (F.unix_micros(now_col) - F.unix_micros(F.col("last_loaded_at"))) / F.lit(3_600_000_000.0)
    return rows.select(
        "table_name",
        "last_loaded_at",
        hours.alias("hours_since"),
        F.coalesce(hours > stale_after_hours, F.lit(True)).alias("stale"),
    )


def daily_digest(tables: Tables, catalog: DataFrame, as_of: dt.date, now: dt.datetime,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Morning digest rows ``(section, label, amount)``."""
    status = (
        canonical_loans(tables, as_of, policy)
        .groupBy(F.coalesce(F.col("status"), F.lit("unknown")).alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("amount"))
        .select(F.lit("status").alias("section"), "label", "amount")
    )
    fresh = data_freshness(tables, now, policy.stale_after_hours).where(F.col("table_name") == "ALL")
    freshness = fresh.select(
        F.inline(F.array(
            F.struct(F.lit("freshness").alias("section"), F.lit("hours_since").alias("label"),
                     F.col("hours_since").alias("amount")),
            F.struct(F.lit("freshness").alias("section"), F.lit("stale").alias("label"),
                     F.when(F.col("stale"), 1.0).otherwise(0.0).alias("amount")),
        ))
    )
    yesterday = as_of - dt.timedelta(days=1)
    events = (
        tables.loan_events.where(utc_date(F.col("timestamp")) == date_lit(yesterday))
        .groupBy(F.col("event_type").alias("label"))
        .agg(F.count_distinct("idempotency_key").cast("double").alias("amount"))
        .select(F.lit("events").alias("section"), "label", "amount")
    )
    synthetic = (
        catalog.where(F.col("price_source") == "synthetic")
        .agg(F.count(F.lit(1)).cast("double").alias("amount"))
        .where(F.col("amount") > 0)
        .select(F.lit("catalog").alias("section"), F.lit("synthetic").alias("label"), "amount")
    )
    return status.unionByName(freshness).unionByName(events).unionByName(synthetic)


def run_summary(spark: SparkSession, as_of: dt.date, candidates: int, appended: int) -> DataFrame:
    return spark.createDataFrame(
        [(as_of, candidates, candidates - appended, appended)],
        "as_of date, candidates bigint, deduplicated bigint, appended bigint",
    )


def pending_events(tables: Tables, log_path: str, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The day's candidate events with ``_new``, false where the log at ``log_path`` has the key. They are stored once
    (at most one row per open loan and event type), so that counting and appending read the same rows."""
    candidates = candidate_events(tables, as_of, policy)
    logged = logged_keys_of_day(tables.spark.read.parquet(log_path), as_of)
    return settled(
        candidates.join(logged, candidates["idempotency_key"] == logged["_logged"], "left").select(
            "idempotency_key", "contract_id", "event_type", "payload", F.col("_logged").isNull().alias("_new")
        )
    )


def append_pending(pending: DataFrame, log_path: str, as_of: dt.date, run_at: dt.datetime | None = None) -> DataFrame:
    """Append the new events among ``pending`` to the log and return the run totals."""
    run_at = run_at or dt.datetime.combine(as_of, dt.time(9, 0), tzinfo=dt.timezone.utc)
    totals = pending.agg(F.count(F.lit(1)).alias("candidates"), F.count_if("_new").alias("appended")).first()
    append_events(event_rows(pending.where(F.col("_new")).drop("_new"), run_at), log_path)
    return run_summary(pending.sparkSession, as_of, int(totals["candidates"]), int(totals["appended"]))


def daily_alert_run(tables: Tables, log_path: str, as_of: dt.date, run_at: dt.datetime | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the day's candidate events, drop keys already logged, append the rest to the event
    log at ``log_path`` and return the run totals. A rerun for the same day appends nothing."""
    return append_pending(pending_events(tables, log_path, as_of, policy), log_path, as_of, run_at)
