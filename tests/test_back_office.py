"""One small loan book worked out by hand: offers, policy, queues, marts and cards. All data are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from loanbook.operators import alerts, cards
from loanbook.operators.catalog import catalog_summary, list_catalog
from loanbook.operators.vehicles import vehicle_identity
from loanbook.sources.tables import Tables
from tests.builders import LOADED, contract, d, write_tables

DUE, TODAY = d(3, 1), d(4, 10)
CATALOG = ("make string, model string, liquidity_class string, ltv_max decimal(9,4), buyout_price decimal(18,2), "
           "max_loan decimal(18,2), price_source string, comment string, source_row long, updated_at timestamp")
EVENTS = "event_id string, timestamp timestamp, contract_id string, event_type string, payload string, actor string, idempotency_key string"
INSPECTIONS = ("inspection_id string, contract_id string, created_at timestamp, assessor string, make string, model string, vin string, "
               "no_vin_reason string, year long, mileage long, photo_count long, answers array<struct<factor_id string, value string>>")


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([
        ("Ferris", "Atlas", "green", Decimal("0.7"), Decimal(12000), Decimal(8400), "client", None, 2, dt.datetime(2026, 2, 1, 8)),
        ("Corvana", "C3", "red", None, None, None, "synthetic", "old", 3, dt.datetime(2026, 1, 1)),
    ], CATALOG)


@pytest.fixture(scope="module")
def book(spark):
    """Loan 1 is in realization, 2 in pre-marketing, 3 was sold, 4 closed and reopened as 5."""
    loans = [
        contract(1, 0, d(1, 1), DUE, deposit_sum=1000000),
        contract(2, 0, d(1, 1), d(3, 20), deposit_sum=500000),
        contract(3, 2, d(1, 1), DUE, deposit_sum=800000, close=d(3, 31)),
        contract(4, 1, d(1, 1), d(2, 1), close=d(2, 1)),
        contract(5, 0, d(2, 1), d(12, 1), prev=4),
    ]
    texts = [(10, 10, "Ferris  atlas"), (10, 12, " ab-12 34"), (20, 10, "FERRIS"), (30, 10, "Ferris Atlas"), (40, 10, "ferris"), (40, 15, "x 1")]
    offers = [
        ("o1", "1", TODAY, "Ann", Decimal(8000), "web", dt.datetime(2026, 4, 10, 9), None),
        ("o2", "1", TODAY, "Bob", Decimal(9000), "web", dt.datetime(2026, 4, 10, 10), None),
        ("o3", "3", d(3, 25), "Cid", Decimal(6000), "web", dt.datetime(2026, 3, 25), None),
    ]
    decision = '{"offer_id": "o3", "decision": "accept", "acknowledged": true, "by": "owner"}'
    inspections = [
        ("i1", "1", dt.datetime(2026, 2, 1), "Eve", "Ferris", "Atlas", None, "worn", 2020, 1, 5, [("owners", "5+"), ("body", "4")]),
        ("i2", "1", dt.datetime(2026, 3, 1), "Eve", "Ferris", "Atlas", None, "worn", 2020, 1, 5, [("owners", " 5+ ")]),
        ("i3", "2", dt.datetime(2026, 3, 1), "Eve", "Ferris", "Other", None, "worn", 2020, 1, 5, [("owners", "1")]),
    ]
    root = write_tables(spark, loans, extra={
        "raw_subjects": ([(10 * k, k, LOADED, "f") for k in (1, 2, 3, 4)], "id long, id_contract long, loaded_at timestamp, source_blob string"),
        "raw_custom_fields_values": (
            [(k, field, item, text, LOADED, "f") for k, (item, field, text) in enumerate(texts)],
            "id long, id_field long, id_obj long, field_value string, loaded_at timestamp, source_blob string",
        ),
        "offers": (offers, "offer_id string, contract_id string, offer_date date, buyer_contact string, offer_amount decimal(18,2), "
                           "channel string, received_at timestamp, comment string"),
        "loan_events": ([
            ("e2", dt.datetime(2026, 3, 26), "3", "DECISION_MADE", decision, "owner", "k1"),
            ("e1", dt.datetime(2026, 3, 17), "1", "PRE_MARKETING_START", "{}", "system", "k2"),
            ("e0", dt.datetime(2026, 4, 2), "1", "REALIZATION_START", "{}", "system", "k3"),
            ("e0", dt.datetime(2026, 4, 2), "1", "REALIZATION_START", "{}", "system", "k3"),
        ], EVENTS),
        "inspections": (inspections, INSPECTIONS),
    })
    return Tables(spark, root)


def by(rows, *names):
    return {tuple(r[n] for n in names) if len(names) > 1 else r[names[0]]: r for r in rows.collect()}


def test_vehicle_ids_pass_from_loan_to_loan(book):
    assert {r.contract_id: r.vehicle_id for r in vehicle_identity(book).collect()} == {
        1: "AB1234", 2: None, 3: None, 4: "VEH-20260101-X1", 5: "VEH-20260101-X1",
    }


@pytest.mark.parametrize("day, offered, kind, recipients", [
    (-7, False, None, None), (-6, False, "attention", ["manager"]), (2, False, "overdue", ["manager", "owner"]), (3, False, None, None),
    (16, False, "pre_marketing", ["assessor", "owner"]), (32, False, "realization", ["assessor", "owner"]),
    (39, False, "no_offers", ["owner", "assessor"]), (39, True, None, None), (46, True, "recommend_cut_5pct", ["owner"]),
    (62, False, "summary", ["owner"]),
])
def test_lifecycle_messages(spark, book, day, offered, kind, recipients):
    offers = spark.createDataFrame([("1", DUE)] if offered else [], "contract_id string, offer_date date")
    as_of = DUE + dt.timedelta(days=day)
    found = alerts.lifecycle_alerts(book.with_tables(offers=offers), as_of).where("contract_id = '1'").collect()
    assert [(r.kind, r.recipients) for r in found] == ([(kind, recipients)] if kind else [])
    assert all(r.idempotency_key == f"1|{r.event_type}|{as_of}" for r in found)


def test_freshness(book):
    at = lambda hour: dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc)
    names = ("raw_contracts", "raw_contract_states")
    assert {(r.table_name, r.hours_since, r.stale) for r in alerts.data_freshness(book, at(6), table_names=names).collect()} == {
        (name, 26.0, False) for name in (*names, "ALL")
    }
    assert all(r.stale for r in alerts.data_freshness(book, at(7), table_names=names).collect())
    never = by(alerts.data_freshness(book, at(6), table_names=(*names, "raw_operations")), "table_name")
    assert never["ALL"].stale and never["ALL"].last_loaded_at is None


def test_card_of_a_loan(book, catalog):
    rows = cards.loan_card(book, catalog, TODAY).where("contract_id = 1").collect()
    card = {(r.section, r.label): r for r in rows}
    assert len(card) == len(rows)
    assert card["header", "realization"].amount == Decimal(10000) and "vin_norm=AB1234" in card["header", "realization"].detail
    assert card["price", "floor_price"].amount == Decimal(8500) and card["appraisal", "max_loan"].amount == Decimal("7812.00")
    assert card["factor", "owners"].detail == "5+: -0.0700"
    assert [(r.seq, r.label) for r in sorted(rows, key=lambda r: r.seq) if r.section == "event"] == [
        (1, "PRE_MARKETING_START"), (2, "REALIZATION_START"),
    ]
    assert "floor_price=8500.00" in card["offer", "o1"].detail and ("offer", "o3") not in card


def test_catalog_lists(catalog):
    assert [tuple(r) for r in list_catalog(catalog).collect()] == [
        ("Corvana", "C3", "red", None, None, "synthetic", "old", "2026-01-01T00:00:00Z"),
        ("Ferris", "Atlas", "green", 0.7, 12000.0, "client", None, "2026-02-01T08:00:00Z"),
    ]
    assert {tuple(r) for r in catalog_summary(catalog).collect()} == {
        ("total", None, 2), ("class", "green", 1), ("class", "red", 1), ("source", "client", 1), ("source", "synthetic", 1),
        ("synthetic_warning", None, 1),
    }
