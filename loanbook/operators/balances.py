"""Accrued balance per loan and its reconciliation with the lending system's own figures.

The accrual rule is not confirmed against the lending system (it matched none of the loans it
was checked on), so every row carries ``confirmed = false``. The start of accrual and a one-off fine
are parameters.

Interest and storage accrue daily at a monthly rate (rate / 30 / 100 of principal per day) since
the last payment, or from the issue date for at least the term's minimum days, and stop when the
penalty starts if the term says so. The penalty runs from the day after the grace period following
the due date, or from the last payment if that is later, at a daily rate on principal (plus accrued
interest when the term says so).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.status import date_lit
from loanbook.operators.current import current_contracts, current_table, latest_per_key
from loanbook.sources.tables import Tables

MONEY = "decimal(18,2)"
WIDE = "decimal(30,8)"

TERM_COLUMNS = [
    "deposit_perc", "penalty_perc", "penalty_days", "min_perc_days", "storage_type", "storage_val",
    "storage_min_days", "is_perc_stop_w_pen", "is_storage_stop_w_pen", "is_penal_from_ret_sum",
]


def latest_terms(tables: Tables) -> DataFrame:
    """Each loan's term: among its current terms, the one with the greatest ``id_term``."""
    terms = current_table(tables, "raw_contracts_terms", ["contract_id", *TERM_COLUMNS]).where(
        F.col("contract_id").isNotNull()
    )
    return latest_per_key(terms, "contract_id", order="id_term", columns=TERM_COLUMNS)


def accrue(loans: DataFrame, as_of: Column, fine_pct: Decimal = Decimal("0")) -> DataFrame:
    """Adds ``interest``, ``storage``, ``penalty`` and ``balance`` to loans carrying ``principal``,
    ``issue_date``, ``due_date``, the term columns and, if known, ``paid_to``, the day of the last payment."""
    if "paid_to" not in loans.columns:
        loans = loans.withColumn("paid_to", F.lit(None).cast("date"))
    p = F.col("principal").cast(WIDE)
    start = F.coalesce("paid_to", "issue_date")
    days = F.greatest(F.datediff(as_of, start), F.lit(0))
    grace = F.coalesce(F.col("penalty_days"), F.lit(0)).cast("int")
    penalty_from = F.date_add(F.col("due_date"), grace)
    penalty_days = F.greatest(F.datediff(as_of, F.greatest(penalty_from, F.when(F.col("due_date").isNotNull(), F.col("paid_to")))), F.lit(0))
    started = F.datediff(as_of, penalty_from) > 0
    until_penalty = F.greatest(F.datediff(penalty_from, start), F.lit(0))

    def accrual_days(min_days: str, stop_flag: str) -> Column:
        least = F.when(F.col("paid_to").isNull(), F.coalesce(F.col(min_days), F.lit(0))).otherwise(F.lit(0))
        d = F.greatest(days, least)
        return F.when(started & (F.col(stop_flag) == 1), F.least(d, until_penalty)).otherwise(d)

    def monthly(rate: str, n: Column) -> Column:
        return (p * F.col(rate).cast(WIDE) / 3000 * n).cast(WIDE)

    interest = F.round(monthly("deposit_perc", accrual_days("min_perc_days", "is_perc_stop_w_pen")), 2)
    storage = F.round(monthly("storage_val", accrual_days("storage_min_days", "is_storage_stop_w_pen")), 2)
    base = F.when(F.col("is_penal_from_ret_sum") == 1, p + interest).otherwise(p)
    fine = F.when(started, base * F.lit(fine_pct).cast(WIDE) / 100).otherwise(F.lit(0))
    penalty = F.round(base * F.col("penalty_perc").cast(WIDE) / 100 * penalty_days + fine, 2)
    return (
        loans.withColumn("interest", interest.cast(MONEY))
        .withColumn("storage", storage.cast(MONEY))
        .withColumn("penalty", penalty.cast(MONEY))
        .withColumn("balance", (F.col("principal") + F.col("interest") + F.col("storage") + F.col("penalty")).cast(MONEY))
        .withColumn("confirmed", F.lit(False))
    )


def _loans_with_terms(tables: Tables) -> DataFrame:
    contracts = current_contracts(tables, ["contract_state", "contract_date", "plan_close_date", "deposit_sum"])
    loans = contracts.where(F.col("contract_state") == 0).select(
        "contract_id",
        F.col("contract_date").alias("issue_date"),
        F.col("plan_close_date").alias("due_date"),
        (F.col("deposit_sum").cast("decimal(20,0)") / 100).cast(MONEY).alias("principal"),
    )
    return loans.join(latest_terms(tables), "contract_id", "left")


#: Operation kinds that settle what has accrued: payments with and without extension, and interest in advance.
PAYMENT_KINDS = (0, 1, 8)


def last_payments(tables: Tables, as_of: dt.date) -> DataFrame:
    """The last day up to ``as_of`` on which each loan paid: one row per loan, reduced before any join."""
    paid = F.col("op_vid").isin(*PAYMENT_KINDS) & (F.col("op_date") <= date_lit(as_of)) & F.col("deposit_id").isNotNull()
    return tables.raw_operations.where(paid).groupBy(F.col("deposit_id").alias("contract_id")).agg(
        F.max("op_date").alias("paid_to")
    )


def accrued_balance(tables: Tables, as_of: dt.date, fine_pct: Decimal = Decimal("0"),
                    since_last_payment: bool = True) -> DataFrame:
    """Per open loan: principal, accrued interest, storage and penalty, and the balance owed. Charges accrue since the
    last payment, or since the issue date if ``since_last_payment`` is off."""
    loans = _loans_with_terms(tables)
    if since_last_payment:
        loans = loans.join(last_payments(tables, as_of), "contract_id", "left")
    out = accrue(loans, date_lit(as_of), fine_pct)
    return out.select(
        "contract_id", F.lit(as_of).cast("date").alias("as_of"), "principal", "interest", "storage", "penalty",
        "balance", "confirmed",
    )


REST_COLUMNS = ("op_rest_base", "op_rest_perc_main", "op_rest_storage_main", "op_rest_penalty_main")


def reconcile_balances(tables: Tables, group_by: str = "storage_type", fine_pct: Decimal = Decimal("0"),
                       tolerance: float = 0.01) -> DataFrame:
    """Computed balance against the lending system's remaining balance after each open loan's
    latest journal operation (on that operation's date), normalised by principal, per group.

    Charges accrue by the rule of :func:`accrued_balance`: since the last payment up to that operation."""
    ops = current_table(tables, "raw_operations", ["deposit_id", "op_vid", "op_date", *REST_COLUMNS]).where(
        F.col("deposit_id").isNotNull() & F.col("op_date").isNotNull()
    )
    last = (
        ops.groupBy("deposit_id")
        .agg(
            F.max_by(F.struct("op_date", *REST_COLUMNS), F.struct("op_date", "op_id")).alias("_o"),
            F.max(F.when(F.col("op_vid").isin(*PAYMENT_KINDS), F.col("op_date"))).alias("paid_to"),
        )
        .select(F.col("deposit_id").alias("contract_id"), "_o.*", "paid_to")
    )
    observed = sum((F.coalesce(F.col(c), F.lit(0)) for c in REST_COLUMNS[1:]), F.coalesce(F.col(REST_COLUMNS[0]), F.lit(0)))
    loans = _loans_with_terms(tables).join(last, "contract_id", "inner")
    computed = accrue(loans, F.col("op_date"), fine_pct).withColumn(
        "observed", (observed.cast("decimal(20,0)") / 100).cast(MONEY)
    )
    rel = F.try_divide((F.col("balance") - F.col("observed")).cast("double"), F.col("principal").cast("double"))
    compared = computed.withColumn("rel_diff", rel)
    return compared.groupBy(F.col(group_by).alias("group_value")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count("rel_diff").alias("compared"),
        F.avg("rel_diff").alias("mean_rel_diff"),
        F.max(F.abs("rel_diff")).alias("max_abs_rel_diff"),
        F.count_if(F.abs("rel_diff") <= tolerance).alias("within_tolerance"),
    ).select(F.lit(group_by).alias("group_by"), F.col("group_value").cast("string").alias("group_value"), "loans",
             "compared", "mean_rel_diff", "max_abs_rel_diff", "within_tolerance")
