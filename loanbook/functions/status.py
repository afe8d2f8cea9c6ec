"""Column expressions for a loan's day offset, traffic-light status and recipients.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.policy import DEFAULT_POLICY, Policy

# Recipient roles in notification order.
ROLES = ("manager", "assessor", "owner")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def offset_days(as_of: Column | dt.date | str, due_date: Column | str) -> Column:
    """Days from the due date to ``as_of``: negative before maturity, NULL without a due date."""
    as_of_col = as_of if isinstance(as_of, Column) else date_lit(as_of)
    return F.datediff(as_of_col, _col(due_date)).cast("bigint")


def loan_status(offset: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Band code of a day offset; NULL offset gives NULL status."""
    o = _col(offset)
    return (
        F.when(o.isNull(), F.lit(None).cast("string"))
        .when(o < policy.attention_from, "active")
        .when(o < policy.overdue_from, "attention")
        .when(o < policy.pre_marketing_from, "overdue")
        .when(o < policy.realization_from, "pre_marketing")
        .otherwise("realization")
    )


def notify_roles(offset: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Roles to notify for a day offset, in the order manager, assessor, owner.

    Active loans notify nobody (empty array); a NULL offset gives NULL.
    """
    o = _col(offset)
    empty = F.array().cast("array<string>")
    return (
        F.when(o.isNull(), F.lit(None).cast("array<string>"))
        .when(o < policy.attention_from, empty)
        .when(o < policy.overdue_from, F.array(F.lit("manager")))
        .when(o < policy.pre_marketing_from, F.array(F.lit("manager"), F.lit("owner")))
        .when(o < policy.realization_from, F.array(F.lit("assessor"), F.lit("owner")))
        .when(o.isin(*policy.owner_only_days), F.array(F.lit("owner")))
        .otherwise(F.array(F.lit("assessor"), F.lit("owner")))
    )


def status_message(contract_id: Column | str, status: Column | str, due_date: Column | str) -> Column:
    """One line of text naming the loan, its status and due date."""
    return F.format_string(
        "Loan %s: status %s, due %s",
        _col(contract_id).cast("string"),
        F.coalesce(_col(status), F.lit("unknown")),
        F.coalesce(F.date_format(_col(due_date), "yyyy-MM-dd"), F.lit("n/a")),
    )
