"""Which reading of the unconfirmed accrual rule best explains what the lending system charged.

Every loan's last payment shows the interest and penalty that were due on that day. Each reading of the rule is priced for
the same day; the readings are compared on most loans, and the error of each is also given for loans held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.balances import latest_terms
from loanbook.operators.current import current_contracts, current_table
from loanbook.sources.tables import Tables

#: Payments with and without extension, and closing payments.
SETTLING_KINDS = (0, 1, 2)
CHARGES = ("op_perc_sum_main", "op_rest_perc_main", "op_penalty_sum", "op_rest_penalty_main")
#: The fixed penalty: a share of the base per late day, and once for being late at all.
FIXED_DAILY, FIXED_ONCE = 0.003, 0.025
#: One loan in so many is held out.
TEST_PARTS = 5
TIE = 1e-9


def last_payments(tables: Tables) -> DataFrame:
    """Per loan its last dated payment: the day, the amount ``charged`` and ``previous``, the day of the payment before.

    Payments are first reduced to one row per loan and day, so a loan with a huge journal stays small.
    """
    operations = current_table(tables, "raw_operations", ["deposit_id", "op_vid", "op_date", *CHARGES]).where(
        F.col("op_vid").isin(*SETTLING_KINDS) & F.col("op_date").isNotNull() & F.col("deposit_id").isNotNull()
    )
    charged = sum((F.col(c) for c in CHARGES[1:]), F.col(CHARGES[0]))
    days = operations.groupBy(F.col("deposit_id").alias("contract_id"), "op_date").agg(
        F.count("*").alias("payments"), F.max_by(F.struct(charged.alias("charged")), "op_id").alias("last")
    )
    newest_first = Window.partitionBy("contract_id").orderBy(F.desc("op_date"))
    return days.select(
        "contract_id", "op_date", F.col("last.charged").alias("charged"),
        F.when(F.col("payments") > 1, F.col("op_date")).otherwise(F.lead("op_date").over(newest_first)).alias("previous"),
        F.row_number().over(newest_first).alias("_place"),
    ).where("_place = 1").drop("_place")


def _errors() -> Column:
    """For each reading of the rule, its error relative to the principal."""
    number = lambda name: F.col(name).cast("double")
    principal, late = number("deposit_sum"), F.greatest(F.datediff("op_date", "plan_close_date") - F.col("penalty_days"), F.lit(0))

    def error(start: str, since: Column, penalty: str) -> Column:
        days = F.datediff("op_date", since) - F.when(F.col("is_perc_stop_w_pen") == 1, late).otherwise(0)
        interest = principal * number("deposit_perc") / 3000 * F.greatest(days, F.col("min_perc_days"))
        base = principal + F.when(F.col("is_penal_from_ret_sum") == 1, interest).otherwise(0)
        fine = {
            "terms": base * number("penalty_perc") / 100 * late,
            "fixed": base * FIXED_DAILY * late + F.when(late > 0, base * FIXED_ONCE).otherwise(0),
        }[penalty]
        difference = F.abs(interest + fine - F.col("charged")) / principal
        return F.struct(F.lit(start).alias("start"), F.lit(penalty).alias("penalty"), difference.alias("error"))

    starts = {"issue": F.col("contract_date"), "payment": F.coalesce("previous", "contract_date")}
    return F.array(*(error(start, since, penalty) for start, since in starts.items() for penalty in ("terms", "fixed")))


def accrual_rule_search(tables: Tables) -> DataFrame:
    """Per storage type and reading (``start`` of accrual, kind of ``penalty``): loans, mean error on the loans compared
    and on those held out, and whether it is the ``best`` of its storage type. Loans that lack a value are left out."""
    contracts = current_contracts(tables, ["deposit_sum", "contract_date", "plan_close_date"]).where("deposit_sum > 0")
    needed = ["contract_date", "plan_close_date", "charged", "penalty_days", "deposit_perc", "penalty_perc", "min_perc_days",
              "is_perc_stop_w_pen", "is_penal_from_ret_sum"]
    loans = contracts.join(last_payments(tables), "contract_id").join(latest_terms(tables), "contract_id").dropna(subset=needed)
    test = F.col("contract_id") % TEST_PARTS == 0
    errors = loans.select("contract_id", "storage_type", F.inline(_errors())).groupBy("storage_type", "start", "penalty").agg(
        F.count("*").alias("loans"), F.avg(F.when(~test, F.col("error"))).alias("fit_error"),
        F.avg(F.when(test, F.col("error"))).alias("test_error"),
    )
    least = F.min("fit_error").over(Window.partitionBy("storage_type"))
    return errors.withColumn("best", F.coalesce(F.col("fit_error") <= least + TIE, F.lit(False)))
