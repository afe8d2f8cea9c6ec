"""Checks the event log against the loans: which status changes and sale-stage starts were logged, missed or unexpected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.status import date_lit
from loanbook.functions.time import utc_timestamp_lit
from loanbook.operators.alerts import LIFECYCLE_RULES, idempotency_key
from loanbook.operators.current import current_contracts
from loanbook.operators.loans import open_by_state_id
from loanbook.policy import DEFAULT_POLICY, Policy
from loanbook.sources.tables import Tables

AUDITED = ("STATUS_CHANGE", "PRE_MARKETING_START", "REALIZATION_START")


def event_offsets(policy: Policy = DEFAULT_POLICY) -> list[tuple[int, str]]:
    """Days past due on which an open loan gives an audited event, with the event's type: a status changes on the first
    day of each band after the first, and the sale stages start by the rules of the lifecycle messages."""
    changes = [policy.attention_from, policy.overdue_from, policy.pre_marketing_from, policy.realization_from]
    starts = [(day, kind) for first, last, kind, *_ in LIFECYCLE_RULES if kind in AUDITED for day in range(first, last + 1)]
    return [(day, "STATUS_CHANGE") for day in changes] + starts


def expected_events(tables: Tables, first_day: dt.date, last_day: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The audited events of every day in the range, from the due dates of the loans that are open now."""
    loans = open_by_state_id(current_contracts(tables, ["contract_state", "plan_close_date"])).where("plan_close_date is not null")
    offsets = F.array(*(
        F.struct(F.date_add("plan_close_date", day).alias("day"), F.lit(kind).alias("event_type")) for day, kind in event_offsets(policy)
    ))
    events = loans.select("contract_id", F.inline(offsets)).where(F.col("day").between(date_lit(first_day), date_lit(last_day)))
    return events.select(
        idempotency_key(F.col("contract_id"), F.col("event_type"), F.col("day")).alias("idempotency_key"),
        F.col("contract_id").cast("string").alias("contract_id"), "event_type",
    )


def logged_events(log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Audited keys that the log holds for the UTC days of the range, with how many different events each has."""
    start, end = (utc_timestamp_lit(f"{day}T00:00:00Z") for day in (first_day, last_day + dt.timedelta(days=1)))
    rows = log.where(F.col("event_type").isin(*AUDITED) & (F.col("timestamp") >= start) & (F.col("timestamp") < end))
    return rows.groupBy("idempotency_key").agg(
        F.min("contract_id").alias("contract_id"), F.min("event_type").alias("event_type"),
        F.count_distinct("event_id").alias("times_logged"),
    )


def lifecycle_event_audit(tables: Tables, first_day: dt.date, last_day: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per expected or logged key: ``logged``, ``missing`` or ``unexpected``, and how often it was logged."""
    expected = expected_events(tables, first_day, last_day, policy).withColumn("_expected", F.lit(True))
    logged = logged_events(tables.loan_events, first_day, last_day)
    both = expected.alias("e").join(logged.alias("l"), "idempotency_key", "full")
    outcome = F.when(F.col("times_logged").isNull(), "missing").when(F.col("_expected").isNull(), "unexpected").otherwise("logged")
    return both.select(
        "idempotency_key",
        F.coalesce("e.contract_id", "l.contract_id").alias("contract_id"),
        F.coalesce("e.event_type", "l.event_type").alias("event_type"),
        outcome.alias("outcome"),
        F.coalesce("times_logged", F.lit(0)).cast("bigint").alias("times_logged"),
    )
