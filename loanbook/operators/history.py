"""What the raw layer showed over time: versions of a row, the course of the open portfolio, months of money moved.

The raw layer keeps every daily copy. Most copies repeat the day before, so they are first reduced to versions: the spans
of time in which the columns of interest stayed the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.status import date_lit
from loanbook.functions.time import utc_date
from loanbook.operators.current import current_contracts, current_table
from loanbook.operators.loans import OPEN_STATE_ID
from loanbook.operators.vehicles import vehicle_identity
from loanbook.policy import DEFAULT_POLICY, Policy
from loanbook.sources.tables import Tables

MONEY = "decimal(18,2)"
UNKNOWN = "unknown"


def currency(minor: Column) -> Column:
    """An amount in currency units from one in minor units; NULL counts as nothing."""
    return F.coalesce(minor, F.lit(0)).cast("decimal(30,0)") / 100


def versions(raw: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Per key, one row for each run of loads in which the ``tracked`` columns stayed the same: ``version`` from 1, their
    values, ``valid_from``, ``valid_to`` (NULL for the newest) and ``loads``.

    Copies of a row within a load count once, and a load without the key changes nothing. Rows are dealt out by key
    once; the steps after that need no further shuffle.
    """
    loads = raw.select(key, "loaded_at", *tracked).where(F.col(key).isNotNull()).repartition(key).dropDuplicates([key, "loaded_at"])
    order = Window.partitionBy(key).orderBy("loaded_at")
    values = F.struct(*tracked)
    changed = F.lag(values).over(order).isNull() | ~F.lag(values).over(order).eqNullSafe(values)
    numbered = loads.withColumn("_new", changed.cast("bigint")).withColumn("version", F.sum("_new").over(order))
    spans = numbered.groupBy(key, "version").agg(
        *(F.any_value(c).alias(c) for c in tracked), F.min("loaded_at").alias("valid_from"), F.count("*").alias("loads")
    )
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("version"))
    return spans.select(key, "version", *tracked, "valid_from", following.alias("valid_to"), "loads")


def contract_history(tables: Tables) -> DataFrame:
    """Which state, due date and close date the source showed for each loan, and from when to when."""
    return versions(tables.raw_contracts, "contract_id", ["contract_state", "plan_close_date", "contract_close"])


def _status_spans(start: Column, stop: Column, due: Column, policy: Policy) -> Column:
    """The part of the days from ``start`` up to, not including, ``stop`` that falls into each status."""
    bands = [
        ("active", None), ("attention", policy.attention_from), ("overdue", policy.overdue_from),
        ("pre_marketing", policy.pre_marketing_from), ("realization", policy.realization_from),
    ]

    def span(status: str, first: Column, last: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), first.alias("start"), last.alias("stop"))

    known = [
        span(
            name,
            start if begins is None else F.greatest(start, F.date_add(due, begins)),
            F.least(stop, F.date_add(due, bands[k + 1][1])) if k + 1 < len(bands) else stop,
        )
        for k, (name, begins) in enumerate(bands)
    ]
    return F.when(due.isNull(), F.array(span(UNKNOWN, start, stop))).otherwise(F.array(*known))


def portfolio_history(tables: Tables, first_day: dt.date, last_day: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open loans and their principal per day and status, as the data stood at the end of each UTC day.

    Each version of a loan adds itself on the day it enters a status and takes itself off on the day it leaves, so the
    work grows with the changes, not with loans times days; a running sum over the days gives the counts.
    """
    after = last_day + dt.timedelta(days=1)
    spans = versions(tables.raw_contracts, "contract_id", ["contract_state", "plan_close_date", "deposit_sum"])
    start = F.greatest(utc_date(F.col("valid_from")), date_lit(first_day))
    stop = F.least(F.coalesce(utc_date(F.col("valid_to")), date_lit(after)), date_lit(after))
    open_spans = spans.where(F.col("contract_state") == OPEN_STATE_ID).select(
        currency(F.col("deposit_sum")).alias("principal"), F.inline(_status_spans(start, stop, F.col("plan_close_date"), policy))
    ).where("start < stop")
    steps = open_spans.select(
        "status",
        F.inline(F.array(
            F.struct(F.col("start").alias("day"), F.lit(1).alias("loans"), F.col("principal").alias("principal")),
            F.struct(F.col("stop").alias("day"), F.lit(-1).alias("loans"), (-F.col("principal")).alias("principal")),
        )),
    ).groupBy("status", "day").agg(F.sum("loans").alias("loans"), F.sum("principal").alias("principal"))
    days = tables.spark.range(1).select(F.explode(F.sequence(date_lit(first_day), date_lit(after))).alias("day"))
    calendar = days.select("day", F.explode(F.array(*map(F.lit, (
        "active", "attention", "overdue", "pre_marketing", "realization", UNKNOWN
    )))).alias("status"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    course = calendar.join(steps, ["day", "status"], "left").select(
        "day", "status",
        F.coalesce(F.sum("loans").over(so_far), F.lit(0)).alias("loans"),
        F.coalesce(F.sum("principal").over(so_far), F.lit(0)).cast(MONEY).alias("principal"),
    )
    return course.where((F.col("loans") > 0) & (F.col("day") <= date_lit(last_day)))


def journal_by_month(tables: Tables) -> DataFrame:
    """Money moved per month and kind of operation, from the current row of every operation."""
    amounts = ["op_sum", "op_perc_sum_main", "op_perc_sum_add", "op_storage_sum", "op_penalty_sum"]
    operations = current_table(tables, "raw_operations", ["deposit_id", "op_vid", "op_date", *amounts])
    total = lambda *names: F.sum(sum((currency(F.col(n)) for n in names[1:]), currency(F.col(names[0])))).cast(MONEY)
    month = F.trunc("op_date", "month").alias("month")
    # per loan first: counting different loans then needs no second copy of the rows
    per_loan = operations.groupBy(month, "op_vid", "deposit_id").agg(
        F.count("*").alias("operations"),
        total("op_sum").alias("principal"),
        total("op_perc_sum_main", "op_perc_sum_add").alias("interest"),
        total("op_storage_sum").alias("storage"),
        total("op_penalty_sum").alias("penalty"),
    )
    return per_loan.groupBy("month", "op_vid").agg(
        F.sum("operations").alias("operations"),
        F.count("deposit_id").alias("loans"),
        *(F.sum(c).cast(MONEY).alias(c) for c in ("principal", "interest", "storage", "penalty")),
    )


def vehicle_history(tables: Tables) -> DataFrame:
    """Per vehicle: its loans of any state, how many are open or ended in a sale, clients, dates and money lent."""
    contracts = current_contracts(tables, ["contract_state", "client_id", "contract_date", "deposit_sum"])
    vehicles = vehicle_identity(tables).where(F.col("vehicle_id").isNotNull()).select("contract_id", "vehicle_id")
    return contracts.join(vehicles, "contract_id").groupBy("vehicle_id").agg(
        F.count("*").alias("loans"),
        F.count_if(F.col("contract_state") == OPEN_STATE_ID).alias("open_loans"),
        F.count_if(F.col("contract_state") == 2).alias("sold_loans"),
        F.count_distinct("client_id").alias("clients"),
        F.min("contract_date").alias("first_issue"),
        F.max("contract_date").alias("last_issue"),
        F.sum(currency(F.col("deposit_sum"))).cast(MONEY).alias("lent"),
    )


def loan_vintages(tables: Tables, as_of: dt.date) -> DataFrame:
    """How the loans of each issue month had ended by each age in months: redeemed, renewed, or sold with the vehicle.

    Every vintage has a row for each age up to that of ``as_of``, also where nothing ended.
    """
    contracts = current_contracts(tables, ["contract_state", "contract_date", "contract_close", "id_prev_contract", "deposit_sum"])
    renewed = contracts.where("id_prev_contract is not null").select(F.col("id_prev_contract").alias("contract_id")).distinct()
    loans = contracts.where(F.col("contract_date") <= date_lit(as_of)).join(
        renewed.withColumn("renewed", F.lit(True)), "contract_id", "left"
    )
    vintage = F.trunc("contract_date", "month").cast("date")

    def age(day: Column) -> Column:
        return F.greatest(F.lit(0), F.months_between(F.trunc(day, "month"), F.col("vintage")).cast("bigint"))

    ended = F.col("contract_state").isin(1, 2) & (F.col("contract_close") <= date_lit(as_of))
    end = F.when(ended, F.when(F.col("contract_state") == 2, "sold").when(F.col("renewed"), "renewed").otherwise("redeemed"))
    by_age = loans.withColumn("vintage", vintage).select(
        "vintage", end.alias("end"), F.when(end.isNotNull(), age(F.col("contract_close"))).alias("age"), "deposit_sum"
    ).groupBy("vintage", "age").agg(
        F.count("*").alias("loans"), F.sum(currency(F.col("deposit_sum"))).alias("lent"),
        *(F.count_if(F.col("end") == kind).alias(kind) for kind in ("redeemed", "renewed", "sold")),
    )
    whole = by_age.groupBy("vintage").agg(F.sum("loans").alias("loans"), F.sum("lent").cast(MONEY).alias("lent"))
    ages = whole.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), age(date_lit(as_of)))).alias("age"))
    so_far = Window.partitionBy("vintage").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ages.join(by_age.drop("loans", "lent"), ["vintage", "age"], "left").select(
        "vintage", "age", "loans", "lent",
        *(F.coalesce(F.sum(kind).over(so_far), F.lit(0)).alias(kind) for kind in ("redeemed", "renewed", "sold")),
    )
