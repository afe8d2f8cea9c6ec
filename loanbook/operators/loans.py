"""Loan status: the open portfolio, renewal detection and the canonical loan view.

Plan shape for the canonical view: the current contracts (one shuffle of ``raw_contracts`` by
loan), extension payments reduced to one row per loan before any join (one shuffle of
``raw_operations`` by loan, combined map-side), the state dictionary joined as a small side,
then pure column expressions for the offset and status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.status import (
    date_lit,
    loan_status,
    notify_roles,
    offset_days,
    status_message,
)
from loanbook.operators.current import current_contracts, current_states
from loanbook.policy import DEFAULT_POLICY, Policy
from loanbook.sources.tables import Tables

OPEN_STATE_ID = 0
OPEN_STATE_CODE = "OPEN"
# Operation kind of a payment that extends the loan (a renewal by repayment).
EXTENSION_PAYMENT_KIND = 0

# Client and vehicle columns of the canonical view that the lending system does not supply.
EMPTY_PARTY_COLUMNS = (
    ("client_name", "string"),
    ("vehicle_id", "string"),
    ("vehicle_make", "string"),
    ("vehicle_model", "string"),
    ("vehicle_year", "bigint"),
)


def decode_state(contracts: DataFrame, states: DataFrame) -> DataFrame:
    """Adds ``status_raw``: the current code of the loan's state, NULL for an unknown id.

    ``states`` is the current state dictionary, a handful of rows; the planner broadcasts it
    from its measured size.
    """
    dictionary = states.select(F.col("state_id"), F.col("code").alias("status_raw"))
    return contracts.join(dictionary, contracts["contract_state"] == dictionary["state_id"], "left").drop(
        "state_id"
    )


def open_by_state_id(contracts: DataFrame) -> DataFrame:
    """Open loans by state id, as the canonical view defines them."""
    return contracts.where(F.col("contract_state") == OPEN_STATE_ID)


def open_by_state_code(contracts: DataFrame, states: DataFrame) -> DataFrame:
    """Open loans by the current dictionary code being exactly ``OPEN``, as profiling does."""
    open_ids = states.where(F.col("code") == OPEN_STATE_CODE).select(F.col("state_id"))
    return contracts.join(open_ids, contracts["contract_state"] == open_ids["state_id"], "left_semi")


def renewal_repayment(operations: DataFrame) -> DataFrame:
    """One row per loan with an extension payment in any load, and its latest payment date.

    Reduced with a hash aggregate, so repeated loads and a loan with a huge journal collapse
    map-side before the shuffle.
    """
    return (
        operations.where(
            (F.col("op_vid") == EXTENSION_PAYMENT_KIND) & F.col("deposit_id").isNotNull()
        )
        .groupBy(F.col("deposit_id"))
        .agg(F.max("op_date").alias("repayment_date"))
    )


def detect_renewals(contracts: DataFrame, operations: DataFrame) -> DataFrame:
    """Adds ``renewed_reopen``, ``renewed_repayment``, ``renewed`` and ``renewed_date``.

    A loan is renewed by reopening when it carries a predecessor pointer (whether or not the
    predecessor exists; its date is the loan's own issue date), and by repayment when the
    journal holds an extension payment for it. ``renewed_date`` is the later known date.
    Operations of unknown loans fall away in the left join.
    """
    repayments = renewal_repayment(operations).withColumn("_repaid", F.lit(True))
    joined = contracts.join(
        repayments, contracts["contract_id"] == repayments["deposit_id"], "left"
    ).drop("deposit_id")
    reopen = F.col("id_prev_contract").isNotNull()
    repaid = F.coalesce(F.col("_repaid"), F.lit(False))
    return (
        joined.withColumn("renewed_reopen", reopen)
        .withColumn("renewed_repayment", repaid)
        .withColumn("renewed", reopen | repaid)
        .withColumn(
            "renewed_date",
            F.greatest(F.when(reopen, F.col("contract_date")), F.col("repayment_date")),
        )
        .drop("_repaid", "repayment_date")
    )


def renewal_detection(tables: Tables) -> DataFrame:
    """Per loan of any state: renewal by reopening, by repayment, and the latest renewal date."""
    contracts = current_contracts(tables, ["contract_date", "id_prev_contract"])
    return detect_renewals(contracts, tables.raw_operations).select(
        "contract_id", "renewed_reopen", "renewed_repayment", "renewed", "renewed_date"
    )


def _as_date(as_of: dt.date | str | Column) -> Column:
    return as_of if isinstance(as_of, Column) else date_lit(as_of)


def with_status(df: DataFrame, as_of: dt.date | str | Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``offset_days`` and ``status`` from ``due_date``."""
    return df.withColumn("offset_days", offset_days(_as_date(as_of), "due_date")).withColumn(
        "status", loan_status("offset_days", policy)
    )


CANONICAL_COLUMNS = (
    "contract_id",
    "issue_date",
    "due_date",
    "offset_days",
    "status_raw",
    "renewed",
    "renewed_date",
    "status",
    "client_name",
    "vehicle_id",
    "vehicle_make",
    "vehicle_model",
    "vehicle_year",
)


def open_loan_base(tables: Tables, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Open loans (current state id 0) with decoded state and renewal, before any date is applied.

    ``extra_columns`` carries further current contract columns (for example ``deposit_sum``)
    without a second pass over the raw table.
    """
    wanted = ["contract_state", "contract_date", "plan_close_date", "id_prev_contract", *extra_columns]
    contracts = open_by_state_id(current_contracts(tables, wanted))
    decoded = decode_state(contracts, current_states(tables))
    return (
        detect_renewals(decoded, tables.raw_operations)
        .withColumnRenamed("contract_date", "issue_date")
        .withColumnRenamed("plan_close_date", "due_date")
    )


def canonical_loans(
    tables: Tables,
    as_of: dt.date | str | Column,
    policy: Policy = DEFAULT_POLICY,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """One row per open loan as of a date, with its traffic-light status.

    The open filter runs on the current row, so a loan closed by a later load is out.
    """
    out = with_status(open_loan_base(tables, extra_columns), as_of, policy)
    for name, dtype in EMPTY_PARTY_COLUMNS:
        out = out.withColumn(name, F.lit(None).cast(dtype))
    return out.select(*CANONICAL_COLUMNS, *extra_columns)


def loan_notifications(tables: Tables, as_of: dt.date | str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per open loan and recipient role; active loans and NULL due dates give none."""
    loans = canonical_loans(tables, as_of, policy).select("contract_id", "status", "offset_days", "due_date")
    return (
        loans.where(F.col("offset_days").isNotNull())
        .select("*", F.explode(notify_roles("offset_days", policy)).alias("role"))
        .select(
            "contract_id",
            "role",
            "status",
            "offset_days",
            "due_date",
            status_message(F.col("contract_id"), F.col("status"), F.col("due_date")).alias("message"),
        )
    )


def daily_status_notice(tables: Tables, loans_raw_path: str, as_of: dt.date, loaded_at: dt.datetime,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Append the newest contract snapshot to loans_raw, then report the status, recipients and
    message of the smallest-numbered snapshot loan with a due date (any state); none is an error."""
    from loanbook.operators.ingest import append_loans_raw, latest_load_rows, map_contracts

    snapshot = latest_load_rows(tables.raw_contracts)
    dated = snapshot.where(F.col("plan_close_date").isNotNull())
    if dated.isEmpty():
        raise ValueError("no snapshot loan has a due date; nothing was appended")
    appended = append_loans_raw(map_contracts(snapshot, loaded_at), loans_raw_path)
    checked = dated.agg(F.min_by(F.struct("contract_id", "plan_close_date"), F.col("contract_id")).alias("_p"))
    due = F.col("_p.plan_close_date")
    offset = offset_days(_as_date(as_of), due)
    return checked.select(
        F.col("_p.contract_id").cast("string").alias("contract_id"),
        due.alias("due_date"),
        offset.alias("offset_days"),
        loan_status(offset, policy).alias("status"),
        notify_roles(offset, policy).alias("recipients"),
        status_message(F.col("_p.contract_id"), loan_status(offset, policy), due).alias("message"),
        F.lit(appended).cast("bigint").alias("appended_rows"),
    )
