"""Waiting offers by the stream, stopped and resumed, and by one batch."""

import datetime as dt
from decimal import Decimal

from loanbook.sources.tables import Tables
from loanbook.streaming.events import EVENT_SCHEMA
from loanbook.streaming.offers import follow_offers, offer_states, stored_waiting_offers, waiting_offers


def event(n, loan, kind, payload):
    return (f"e{n}", dt.datetime(2026, 3, n), loan, kind, payload, "x", f"k{n}")


LOTS = [
    [
        event(3, "1", "OFFER_RECEIVED", '{"offer_id": "a", "amount": 900.5}'),
        event(4, "1", "DECISION_MADE", '{"offer_id": "b", "acknowledged": true}'),  # before its offer arrives
        event(5, "2", "OFFER_RECEIVED", '{"offer_id": "a", "amount": 7}'),
        event(6, "2", "DECISION_MADE", '{"offer_id": "a", "acknowledged": false}'),
        event(7, "3", "OFFER_RECEIVED", "{broken"),
        event(8, "4", "DECISION_MADE", '{"offer_id": "z", "acknowledged": true}'),
    ],
    [
        event(2, "1", "OFFER_RECEIVED", '{"offer_id": "b", "amount": 1000}'),
        event(3, "1", "OFFER_RECEIVED", '{"offer_id": "a", "amount": 900.5}'),  # a copy
        event(1, "1", "OFFER_RECEIVED", '{"offer_id": "c", "amount": 100}'),  # days late
        event(9, "5", "OFFER_RECEIVED", '{"offer_id": "q", "amount": 1}'),
        event(10, "5", "DECISION_MADE", '{"offer_id": "q", "acknowledged": true}'),
    ],
]
EXPECTED = {
    ("1", 3, 2, Decimal("900.50"), dt.datetime(2026, 3, 1)), ("2", 1, 1, Decimal("7.00"), dt.datetime(2026, 3, 5)), ("5", 1, 0, None, None),
}


def test_stream_resumes_and_equals_a_batch(spark, scratch_dir):
    inbox, sink, checkpoint = (f"{scratch_dir}/{name}" for name in ("inbox", "sink", "checkpoint"))
    for lot in LOTS:
        spark.createDataFrame(lot, EVENT_SCHEMA).write.mode("append").parquet(inbox)
        follow_offers(spark, inbox, sink, checkpoint)
    assert {tuple(r) for r in stored_waiting_offers(spark, sink).collect()} == EXPECTED
    assert {tuple(r) for r in waiting_offers(offer_states(spark.read.parquet(inbox))).collect()} == EXPECTED


def test_batch_over_the_sample_log(spark, small):
    found = waiting_offers(offer_states(Tables(spark, small).loan_events))
    assert found.count() > 0 and found.where("waiting > offers").count() == 0
