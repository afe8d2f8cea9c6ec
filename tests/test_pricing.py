"""Prices, alerts and the event log on loans worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loanbook.operators import alerts, balances
from loanbook.sources.tables import Tables
from tests.builders import LOADED, contract, d, write_tables

CATALOG = ("make string, model string, liquidity_class string, ltv_max decimal(9,4), buyout_price decimal(18,2), "
           "max_loan decimal(18,2), price_source string")
ITEMS = "id bigint, id_contract bigint, loaded_at timestamp, source_blob string"
VALUES = "id bigint, id_field bigint, id_obj bigint, field_value string, loaded_at timestamp, source_blob string"
INSPECTIONS = ("inspection_id string, contract_id string, created_at timestamp, assessor string, make string, model string, "
               "vin string, no_vin_reason string, year bigint, mileage bigint, photo_count bigint, "
               "answers array<struct<factor_id string, value string>>")
DUE = d(3, 1)


def tables(spark):
    """A loan of 10000.00 on a green vehicle, appraised at 12000.00, and one that is not due."""
    root = write_tables(spark, [contract(1, 0, d(1, 1), DUE, deposit_sum=1000000), contract(2, 0, d(1, 1), d(12, 1))], extra={
        "raw_subjects": ([(10, 1, LOADED, "f")], ITEMS),
        "raw_custom_fields_values": ([(1, 10, 10, "Ferris  atlas", LOADED, "f")], VALUES),
        "inspections": ([("i1", "1", LOADED, "a", "Ferris", "Atlas", None, "worn", 2020, 1, 1, [])], INSPECTIONS),
    })
    catalog = spark.createDataFrame(
        [("Ferris", "Atlas", "green", Decimal("0.7"), Decimal("12000"), Decimal("8400"), "client")], CATALOG
    )
    return Tables(spark, root), catalog


def test_a_key_logged_twice_is_one_candidate(spark, scratch_dir):
    base, _ = tables(spark)
    day = DUE + dt.timedelta(days=39)
    base = base.with_tables(offers=spark.createDataFrame([], "contract_id string, offer_date date"))
    keys = [r.idempotency_key for r in alerts.candidate_events(base, day).collect()]
    assert keys
    log = spark.createDataFrame([(f"e{k}", dt.datetime(2026, 4, 9), "1", "ALERT_SENT", "{}", "system", keys[0], day) for k in range(2)],
                                "event_id string, timestamp timestamp, contract_id string, event_type string, payload string, "
                                "actor string, idempotency_key string, event_date date")
    log.write.partitionBy("event_date").parquet(f"{scratch_dir}/log")
    totals = alerts.daily_alert_run(base, f"{scratch_dir}/log", day).first()
    assert (totals.candidates, totals.deduplicated, totals.appended) == (len(keys), 1, len(keys) - 1)
    assert alerts.daily_alert_run(base, f"{scratch_dir}/log", day).first().appended == 0


def test_compaction_keeps_the_decision_that_counts(spark):
    at = dt.datetime(2026, 1, 1, 9)
    rows = [
        ("b", at, "DECISION_MADE", '{"acknowledged": false}', "k1"), ("c", at + dt.timedelta(hours=1), "DECISION_MADE", '{"acknowledged": true}', "k1"),
        ("d", at + dt.timedelta(hours=2), "DECISION_MADE", '{"acknowledged": true}', "k1"), ("f", at, "IMPORT", None, "k2"),
        ("e", at, "IMPORT", "no json", "k2"), ("e", at, "IMPORT", "no json", "k2"),
    ]
    log = spark.createDataFrame(rows, "event_id string, timestamp timestamp, event_type string, payload string, idempotency_key string")
    once = alerts.compact_events(log)
    assert sorted(r.event_id for r in once.collect()) == ["c", "e"]
    assert alerts.compact_events(once).exceptAll(once).count() == 0


def test_charges_start_again_with_a_payment(spark):
    terms = {"deposit_perc": "3", "penalty_perc": "0.5", "storage_val": "0"}
    loan = spark.createDataFrame([(1, Decimal("1000.00"), d(1, 1, 2020), d(6, 1), d(5, 30)), (2, Decimal("1000.00"), d(1, 1, 2020), d(6, 1), None)],
                                 "contract_id bigint, principal decimal(18,2), issue_date date, due_date date, paid_to date")
    flags = ["penalty_days", "min_perc_days", "storage_min_days", "is_perc_stop_w_pen", "is_storage_stop_w_pen", "is_penal_from_ret_sum"]
    loan = loan.withColumns({k: F.lit(v).cast("decimal(19,5)") for k, v in terms.items()} | {k: F.lit(0).cast("bigint") for k in flags})
    paid, unpaid = balances.accrue(loan, F.lit(d(5, 31))).orderBy("contract_id").collect()
    assert paid.interest == Decimal("1.00") and unpaid.interest > 2000
