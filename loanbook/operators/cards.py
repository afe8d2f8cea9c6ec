"""Loan cards: everything known about each open loan, as long rows.

A card is emitted as ``(contract_id, section, seq, at, label, amount, detail)`` rows rather than
one row of nested arrays: a loan with a very long event history then spreads over many rows
and tasks instead of being gathered into one value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.appraisal import appraise, scored_factors
from loanbook.operators.marts import open_loans_with_vehicles
from loanbook.operators.pricing import MONEY, apply_decisions, pricing_snapshot, route_offers
from loanbook.policy import DEFAULT_POLICY, Policy
from loanbook.sources.tables import Tables

CARD_COLUMNS = ("contract_id", "section", "seq", "at", "label", "amount", "detail")

# Payload fields shown in the event history.
PAYLOAD_FIELDS = ("status", "offset", "recipients", "offer_id", "decision", "by", "amount", "reason", "source")


def _row(contract_id: Column, section: str, seq: Column, at: Column, label: Column, amount: Column,
         detail: Column) -> list[Column]:
    return [
        contract_id.cast("bigint").alias("contract_id"),
        F.lit(section).alias("section"),
        seq.cast("bigint").alias("seq"),
        at.cast("timestamp").alias("at"),
        label.cast("string").alias("label"),
        amount.cast(MONEY).alias("amount"),
        detail.cast("string").alias("detail"),
    ]


def _facts(names: tuple[str, ...]) -> Column:
    """``name=value`` for those that are known."""
    return F.concat_ws(", ", *[F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in names])


def loan_card(tables: Tables, catalog: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Cards of the open loans as of a date. Events are numbered in the order of their time; the balance is listed
    without an amount as long as its rule is not confirmed."""
    loans = open_loans_with_vehicles(tables, catalog, as_of, policy)
    keys = loans.select("contract_id", F.col("contract_id").cast("string").alias("_cid"))
    facts = ("contract_num", "issue_date", "due_date", "cycle_day", "offset_days", "renewed", "renewed_date", "make",
             "model", "vin_norm", "plate_norm")
    header = loans.select(*_row(
        F.col("contract_id"), "header", F.lit(0), F.lit(None), F.col("status"), F.col("principal"), _facts(facts)
    ))
    prices = pricing_snapshot(tables, catalog, as_of, policy).select(
        "contract_id", F.inline(F.array(
            F.struct(F.lit(1).alias("seq"), F.lit("floor_price").alias("label"), F.col("floor_price").alias("amount"),
                     F.concat(F.lit("floor_pct="), "floor_pct").alias("detail")),
            F.struct(F.lit(2).alias("seq"), F.lit("realization_price").alias("label"),
                     F.col("realization_price").alias("amount"),
                     F.concat(F.lit("depreciation_coeff="), "depreciation_coeff").alias("detail")),
            F.struct(F.lit(3).alias("seq"), F.lit("balance").alias("label"), F.col("balance_amount").alias("amount"),
                     F.lit("not confirmed").alias("detail")),
        ))
    ).select(*_row(F.col("contract_id"), "price", F.col("seq"), F.lit(None), F.col("label"), F.col("amount"), F.col("detail")))
    appraisals = appraise(tables.inspections, catalog)
    newest = appraisals.groupBy("contract_id").agg(
        F.max_by(F.struct("inspection_id", "created_at", "max_loan", "total_discount", "liquidity_class", "base_price"),
                 F.struct("created_at", "inspection_id")).alias("_a")
    )
    assessors = tables.inspections.select("inspection_id", "assessor")
    appraisal_rows = (
        newest.withColumnRenamed("contract_id", "_loan").join(keys, F.col("_loan") == F.col("_cid"))
        .select("contract_id", "_a.*").join(assessors, "inspection_id")
        .select(*_row(
            F.col("contract_id"), "appraisal", F.lit(0), F.col("created_at"), F.lit("max_loan"), F.col("max_loan"),
            _facts(("inspection_id", "assessor", "base_price", "total_discount", "liquidity_class")),
        ))
    )
    factors = (
        tables.inspections.join(newest.select(F.col("_a.inspection_id").alias("inspection_id")), "inspection_id", "left_semi")
        .select("contract_id", "created_at", F.posexplode(scored_factors(F.col("answers"))).alias("pos", "f"))
        .join(keys.withColumnRenamed("contract_id", "_id"), F.col("contract_id") == F.col("_cid"), "inner")
        .select(*_row(F.col("_id"), "factor", F.col("pos") + 1, F.col("created_at"), F.col("f.factor_id"), F.lit(None),
                      F.format_string("%s: %s", F.col("f.value"), F.col("f.discount").cast("string"))))
    )
    fields = [F.concat(F.lit(f + "="), F.get_json_object("payload", f"$.{f}")) for f in PAYLOAD_FIELDS]
    in_order = Window.partitionBy("_id").orderBy("timestamp", "event_id")
    events = (
        tables.loan_events.join(keys.withColumnRenamed("contract_id", "_id"), F.col("contract_id") == F.col("_cid"))
        .dropDuplicates(["event_id"])
        .withColumn("seq", F.row_number().over(in_order))
        .select(*_row(F.col("_id"), "event", F.col("seq"), F.col("timestamp"), F.col("event_type"), F.lit(None),
                      F.concat_ws(", ", F.concat(F.lit("actor="), "actor"), *fields)))
    )
    routed = route_offers(tables, catalog, policy).select("offer_id", "floor_price")
    contacts = tables.offers.select("offer_id", "buyer_contact")
    offers = (
        apply_decisions(tables.offers, tables.loan_events)
        .join(keys.withColumnRenamed("contract_id", "_id"), F.col("contract_id") == F.col("_cid"))
        .join(routed, "offer_id", "left").join(contacts, "offer_id", "left")
        .select(*_row(F.col("_id"), "offer", F.lit(0), F.col("decided_at"), F.col("offer_id"), F.col("offer_amount"),
                      _facts(("offer_date", "buyer_contact", "floor_price", "decision", "decided_by"))))
    )
    return header.unionByName(prices).unionByName(appraisal_rows).unionByName(factors).unionByName(events).unionByName(offers)
