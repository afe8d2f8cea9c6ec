"""Lending policy: the thresholds every status, alert and price calculation reads.

The values are folded into Spark literals, so a policy never reaches an executor as Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Days-past-due band starts, floor percentages and the depreciation rule.

    A loan's offset is ``as_of - due_date`` in days (negative before maturity). Bands:
    up to ``attention_from - 1`` active, then attention, overdue, pre-marketing and realization.
    """

    attention_from: int = -6
    overdue_from: int = 2
    pre_marketing_from: int = 16
    realization_from: int = 32
    # Realization-day milestones that go to the owner alone.
    owner_only_days: tuple[int, ...] = (39, 46, 62)
    # Floor price as a share of principal, by catalog liquidity class.
    floor_green: Decimal = Decimal("0.85")
    floor_yellow: Decimal = Decimal("0.90")
    # The realization price loses this share of the appraisal per ``depreciation_days`` days.
    depreciation_step: Decimal = Decimal("0.01")
    depreciation_days: int = 10
    # Data older than this many hours is stale.
    stale_after_hours: float = 26.0
    # Loans this many days past due need an appraisal with a base price.
    backfill_from: int = 11


DEFAULT_POLICY = Policy()

# Traffic-light status codes in band order.
STATUS_CODES = ("active", "attention", "overdue", "pre_marketing", "realization")
