"""Versions of loans and the course of the portfolio on hand-worked loads."""

import datetime as dt
from decimal import Decimal

from loanbook.operators.event_audit import lifecycle_event_audit
from loanbook.operators.history import contract_history, portfolio_history
from loanbook.operators.loans import canonical_loans
from loanbook.sources.tables import Tables
from tests.builders import contract, d, write_tables


def load(day, hour=4):
    return dt.datetime(2026, 3, day, hour)


def test_a_value_that_changes_back_gives_three_versions(spark):
    issued, due = d(1, 1), d(3, 3)
    rows = [
        contract(1, 0, issued, due, loaded_at=load(1)),
        contract(1, 0, issued, due, loaded_at=load(1)),  # a copy
        contract(1, 0, issued, due, deposit_sum=5, loaded_at=load(2)),  # another column
        contract(1, 3, issued, due, loaded_at=load(4)),
        contract(1, 0, issued, due, loaded_at=load(5)),
        contract(2, 0, issued, None, loaded_at=load(1)),
        contract(2, 0, issued, None, loaded_at=load(4)),
        contract(2, 0, issued, due, loaded_at=load(4, 20)),
    ]
    found = contract_history(Tables(spark, write_tables(spark, rows[::-1]))).orderBy("contract_id", "version").collect()
    assert [(r.contract_id, r.version, r.contract_state, r.plan_close_date, r.valid_from, r.valid_to, r.loads) for r in found] == [
        (1, 1, 0, due, load(1), load(4), 2),
        (1, 2, 3, due, load(4), load(5), 1),
        (1, 3, 0, due, load(5), None, 1),
        (2, 1, 0, None, load(1), load(4, 20), 2),
        (2, 2, 0, due, load(4, 20), None, 1),
    ]


def test_portfolio_follows_bands_and_loads(spark):
    rows = [
        contract(1, 0, d(1, 1), d(3, 3), loaded_at=load(1)),  # overdue from the 5th
        contract(1, 1, d(1, 1), d(3, 3), loaded_at=load(7)),  # closed
        contract(2, 0, d(1, 1), None, deposit_sum=None, loaded_at=load(3)),
        contract(2, 0, d(1, 1), d(6, 1), deposit_sum=250, loaded_at=load(3, 20)),  # the later load of a day counts
        contract(3, 0, d(1, 1), None, deposit_sum=100, loaded_at=load(6)),
    ]
    tables = Tables(spark, write_tables(spark, rows))
    found = {(r.day.day, r.status): (r.loans, r.principal) for r in portfolio_history(tables, d(3, 2), d(3, 8)).collect()}
    euros = Decimal("1000.00")
    expected = {(day, "attention" if day < 5 else "overdue"): (1, euros) for day in range(2, 7)}
    expected |= {(day, "active"): (1, Decimal("2.50")) for day in range(3, 9)}
    expected |= {(day, "unknown"): (1, Decimal("1.00")) for day in range(6, 9)}
    assert found == expected
    today = canonical_loans(tables, d(3, 8)).groupBy("status").count().collect()
    assert {r[0] or "unknown": r[1] for r in today} == {status: n for (day, status), (n, _) in found.items() if day == 8}


def test_audit_tells_logged_missing_and_unexpected_events_apart(spark):
    rows = [contract(1, 0, d(1, 1), d(3, 1)), contract(2, 1, d(1, 1), d(3, 1))]
    at = dt.datetime(2026, 3, 3, 9)
    log = [
        ("e1", at, "1", "STATUS_CHANGE", "1|STATUS_CHANGE|2026-03-03"),
        ("e1", at, "1", "STATUS_CHANGE", "1|STATUS_CHANGE|2026-03-03"),  # an exact copy
        ("e2", at, "1", "STATUS_CHANGE", "1|STATUS_CHANGE|2026-03-03"),
        ("e3", at, "2", "STATUS_CHANGE", "2|STATUS_CHANGE|2026-03-03"),  # the loan is closed
        ("e4", at, "1", "IMPORT", "1|IMPORT|2026-03-03"),
        ("e5", dt.datetime(2026, 4, 3), "1", "REALIZATION_START", "1|REALIZATION_START|2026-04-02"),  # logged after the range
    ]
    schema = "event_id string, timestamp timestamp, contract_id string, event_type string, idempotency_key string"
    tables = Tables(spark, write_tables(spark, rows, extra={"loan_events": (log, schema)}))
    found = {r.idempotency_key: (r.outcome, r.times_logged) for r in lifecycle_event_audit(tables, d(3, 1), d(4, 2)).collect()}
    assert found == {
        "1|STATUS_CHANGE|2026-03-03": ("logged", 2),
        "2|STATUS_CHANGE|2026-03-03": ("unexpected", 1),
        "1|STATUS_CHANGE|2026-03-17": ("missing", 0),
        "1|PRE_MARKETING_START|2026-03-17": ("missing", 0),
        "1|STATUS_CHANGE|2026-04-02": ("missing", 0),
        "1|REALIZATION_START|2026-04-02": ("missing", 0),
    }
