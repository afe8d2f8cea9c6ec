"""Data-quality and portfolio profiles over the current raw layer.

Each profile is a small aggregate over a large scan: filters and column lists reach the
Parquet reader, every grouping combines map-side, and only the final rows leave the cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.status import date_lit, offset_days
from loanbook.functions.text import non_blank
from loanbook.operators.current import current_contracts, current_states, current_table, latest_per_key
from loanbook.operators.loans import (
    EXTENSION_PAYMENT_KIND,
    detect_renewals,
    open_by_state_code,
)
from loanbook.sources.tables import Tables


def _open_loans(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Open loans by current state code ``OPEN``, carrying ``columns``."""
    return open_by_state_code(current_contracts(tables, ["contract_state", *columns]), current_states(tables))


def portfolio_counts(tables: Tables) -> DataFrame:
    """Contracts in the source, open loans, and open loans with a predecessor pointer."""
    contracts = current_contracts(tables, ["contract_state", "id_prev_contract"])
    open_ids = (
        current_states(tables).where(F.col("code") == "OPEN").select(F.col("state_id").alias("_open_state"))
    )
    flagged = contracts.join(open_ids, contracts["contract_state"] == open_ids["_open_state"], "left")
    is_open = F.col("_open_state").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(is_open).alias("open_loans"),
        F.count_if(is_open & F.col("id_prev_contract").isNotNull()).alias("open_with_prev"),
    )


def state_distribution(tables: Tables) -> DataFrame:
    """Current contracts per known state; unknown and NULL states drop out."""
    contracts = current_contracts(tables, ["contract_state"])
    counts = contracts.groupBy("contract_state").agg(F.count(F.lit(1)).alias("contracts"))
    states = current_states(tables)
    return counts.join(states, counts["contract_state"] == states["state_id"], "inner").select(
        "state_id", "code", "contracts"
    )


AGING_BUCKETS = ("1_le_-7", "2_-6..+1", "3_+2..+15", "4_+16..+31", "5_ge_+32")


def aging_bucket(offset: F.Column) -> F.Column:
    return (
        F.when(offset <= -7, AGING_BUCKETS[0])
        .when(offset <= 1, AGING_BUCKETS[1])
        .when(offset <= 15, AGING_BUCKETS[2])
        .when(offset <= 31, AGING_BUCKETS[3])
        .otherwise(AGING_BUCKETS[4])
    )


def aging_distribution(tables: Tables, as_of: dt.date) -> DataFrame:
    """Open loans with a due date per days-past-due bucket."""
    loans = _open_loans(tables, ["plan_close_date"]).where(F.col("plan_close_date").isNotNull())
    return (
        loans.select(aging_bucket(offset_days(as_of, "plan_close_date")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("loans"))
    )


def date_anomalies(tables: Tables) -> DataFrame:
    """Open loans with no due date, and open loans whose term is zero or negative days."""
    loans = _open_loans(tables, ["contract_date", "plan_close_date"])
    term = F.datediff("plan_close_date", "contract_date")
    return loans.agg(
        F.count_if(F.col("plan_close_date").isNull()).alias("null_due"),
        F.count_if(term <= 0).alias("nonpositive_term"),
    )


def term_histogram(tables: Tables) -> DataFrame:
    """Current contracts of any state per term in days (due minus issue)."""
    contracts = current_contracts(tables, ["contract_date", "plan_close_date"])
    return (
        contracts.where(F.col("contract_date").isNotNull() & F.col("plan_close_date").isNotNull())
        .groupBy(F.datediff("plan_close_date", "contract_date").cast("bigint").alias("term_days"))
        .agg(F.count(F.lit(1)).alias("contracts"))
    )


def active_term_histogram(tables: Tables) -> DataFrame:
    """Open loans per term in days, split by renewal flag."""
    loans = _open_loans(tables, ["contract_date", "plan_close_date", "id_prev_contract"]).where(
        F.col("contract_date").isNotNull() & F.col("plan_close_date").isNotNull()
    )
    renewed = detect_renewals(loans, tables.raw_operations)
    return renewed.groupBy(
        F.datediff("plan_close_date", "contract_date").cast("bigint").alias("term_days"),
        F.col("renewed").cast("bigint").alias("renewed_flag"),
    ).agg(F.count(F.lit(1)).alias("loans"))


def renewal_share_active(tables: Tables) -> DataFrame:
    """Open loans renewed by either branch, all open loans, and the share."""
    loans = _open_loans(tables, ["contract_date", "id_prev_contract"])
    renewed = detect_renewals(loans, tables.raw_operations)
    counts = renewed.agg(
        F.count_if(F.col("renewed")).alias("renewed_open"),
        F.count(F.lit(1)).alias("open_total"),
    )
    return counts.withColumn(
        "share", F.try_divide(F.col("renewed_open").cast("double"), F.col("open_total").cast("double"))
    ).withColumn("share", F.when(F.col("open_total") > 0, F.col("share")))


def repayment_reach(tables: Tables) -> DataFrame:
    """Loans with an extension payment in the journal (unknown loans included), and all loans.

    Both id sets are tagged, unioned and deduplicated in one shuffle, then counted; no join
    of single-row aggregates is needed.
    """
    repaid = tables.raw_operations.where(
        (F.col("op_vid") == EXTENSION_PAYMENT_KIND) & F.col("deposit_id").isNotNull()
    ).select(F.lit("repaid").alias("tag"), F.col("deposit_id").alias("id"))
    loans = tables.raw_contracts.select(F.lit("loan").alias("tag"), F.col("contract_id").alias("id"))
    ids = repaid.unionByName(loans).distinct()
    return ids.agg(
        F.count_if(F.col("tag") == "repaid").alias("repaid_loans"),
        F.count_if(F.col("tag") == "loan").alias("total_loans"),
    )


def operation_type_counts(tables: Tables) -> DataFrame:
    """Current journal operations per kind; NULL is a kind of its own."""
    ops = current_table(tables, "raw_operations", ["op_vid"])
    return ops.groupBy("op_vid").agg(F.count(F.lit(1)).alias("operations"))


def exchange_profile(tables: Tables) -> DataFrame:
    """Loans per exchange rate, and matched term rows per pair of exchange flags."""
    contracts = current_contracts(tables, ["exchange_rate"])
    rates = contracts.groupBy(F.col("exchange_rate").alias("value_1")).agg(F.count(F.lit(1)).alias("rows"))
    rates = rates.select(
        F.lit("exchange_rate").alias("dimension"),
        "value_1",
        F.lit(None).cast("bigint").alias("value_2"),
        "rows",
    )
    terms = current_table(tables, "raw_contracts_terms", ["contract_id", "use_exchange", "use_exchange_if_increase"])
    matched = terms.join(contracts.select("contract_id"), "contract_id", "left_semi")
    flags = matched.groupBy(
        F.col("use_exchange").alias("value_1"), F.col("use_exchange_if_increase").alias("value_2")
    ).agg(F.count(F.lit(1)).alias("rows"))
    flags = flags.select(F.lit("exchange_flags").alias("dimension"), "value_1", "value_2", "rows")
    return rates.unionByName(flags)


# Term columns profiled one at a time (the grace pair is profiled as a pair).
_TERM_PROFILES = ("is_pay_perc_on_future", "start_moment", "id_op", "acc_pay_scheme", "is_privilege_in_exceed_days")


def terms_profile(tables: Tables) -> DataFrame:
    """Six frequency tables over current loan terms, computed in one scan and one shuffle.

    Each term row is unpivoted into one ``(profile, value_1, value_2)`` row per profile, then
    all six groupings run as a single aggregate; NULL is a value of its own.
    """
    cols = [*_TERM_PROFILES, "exceed_days", "exceed_months"]
    terms = current_table(tables, "raw_contracts_terms", cols)
    entries = [
        F.struct(F.lit(name).alias("profile"), F.col(name).cast("string").alias("value_1"),
                 F.lit(None).cast("string").alias("value_2"))
        for name in _TERM_PROFILES
    ]
    entries.append(
        F.struct(
            F.lit("exceed_days_months").alias("profile"),
            F.col("exceed_days").cast("string").alias("value_1"),
            F.col("exceed_months").cast("string").alias("value_2"),
        )
    )
    return (
        terms.select(F.inline(F.array(*entries)))
        .groupBy("profile", "value_1", "value_2")
        .agg(F.count(F.lit(1)).alias("terms"))
    )


def fee_profile(tables: Tables) -> DataFrame:
    """Open loans per storage-fee type, with a non-zero storage rate, and with insurance.

    A loan's term is its current term with the greatest ``id_term``.
    """
    loans = _open_loans(tables, [])
    terms = current_table(tables, "raw_contracts_terms", ["contract_id", "storage_type", "storage_val", "insure_val"])
    latest_term = latest_per_key(
        terms.where(F.col("contract_id").isNotNull()), "contract_id", order="id_term",
        columns=["storage_type", "storage_val", "insure_val"],
    )
    joined = loans.select("contract_id").join(latest_term, "contract_id", "left")
    return joined.groupBy("storage_type").agg(
        F.count(F.lit(1)).alias("open_loans"),
        F.count_if(F.col("storage_val") > 0).alias("with_storage_rate"),
        F.count_if(F.col("insure_val") > 0).alias("with_insurance"),
    )


def state_catalog(tables: Tables) -> DataFrame:
    """Current loan states in display order."""
    return current_states(tables).select("state_id", "code", "sort_order").orderBy("sort_order", "state_id")


# Name fragments searched in the attribute dictionary, per preset, and the row cap of a preset.
FIELD_SEARCH_PRESETS: dict[str, tuple[str, ...]] = {
    "vin": ("VIN", "AUTO"),
    "sale": ("SALE", "PRICE", "REALIZ", "SOLD"),
    "vehicle": ("MARK", "BRAND", "MODEL", "YEAR", "GOD", "NUM", "GOSNOM", "REG", "PLATE"),
}
FIELD_SEARCH_LIMITS: dict[str, int] = {"vehicle": 200}


def search_fields(
    fields: DataFrame,
    presets: dict[str, Sequence[str]] = FIELD_SEARCH_PRESETS,
    limits: dict[str, int] = FIELD_SEARCH_LIMITS,
) -> DataFrame:
    """Dictionary fields whose name contains any fragment of a preset (case-sensitive).

    A preset with a limit keeps its first fields by id; the limit is part of the search.
    """
    parts = []
    for preset, fragments in presets.items():
        cond = F.lit(False)
        for frag in fragments:
            cond = cond | F.col("name").contains(frag)
        hits = fields.where(cond).select(F.lit(preset).alias("preset"), "id", "id_obj_table", "name")
        if preset in limits:
            hits = hits.orderBy("id").limit(limits[preset])
        parts.append(hits)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def field_search(tables: Tables) -> DataFrame:
    fields = current_table(tables, "raw_dir_custom_fields", ["id_obj_table", "name"])
    return search_fields(fields)


def dictionary_lookup(tables: Tables, ids: Sequence[int] = (10, 12, 15, 22)) -> DataFrame:
    """Current dictionary fields by id list; absent ids give no row."""
    fields = tables.raw_dir_custom_fields.where(F.col("id").isin(*ids))
    return latest_per_key(fields, "id", columns=["id_obj_table", "name", "field_type"])


def active_with_operation(tables: Tables, kinds: Sequence[int] = (0,)) -> DataFrame:
    """Distinct open loans with at least one journal operation of the given kinds."""
    kinds = sorted(set(int(k) for k in kinds))
    if not kinds:
        raise ValueError("active_with_operation needs at least one operation kind")
    loans = _open_loans(tables, [])
    ops = tables.raw_operations.where(F.col("op_vid").isin(*kinds)).select(F.col("deposit_id")).distinct()
    hit = loans.join(ops, loans["contract_id"] == ops["deposit_id"], "left_semi")
    return hit.agg(F.count(F.lit(1)).alias("loans")).select(
        F.array(*[F.lit(k).cast("bigint") for k in kinds]).alias("kinds"), "loans"
    )


def attribute_fill(tables: Tables, fields: Sequence[int] = (10, 12, 15, 22)) -> DataFrame:
    """Per listed attribute field: current value rows and non-blank ones; absent fields give zeros."""
    fields = [int(f) for f in fields]
    if not fields:
        raise ValueError("attribute_fill needs at least one field id")
    values = current_table(tables, "raw_custom_fields_values", ["id_field", "field_value"]).where(
        F.col("id_field").isin(*fields)
    )
    counts = values.groupBy("id_field").agg(
        F.count(F.lit(1)).alias("value_rows"), F.count_if(non_blank(F.col("field_value"))).alias("non_blank")
    )
    spark = values.sparkSession
    listed = spark.createDataFrame([(f,) for f in sorted(set(fields))], "id_field bigint")
    return (
        listed.join(counts, "id_field", "left")
        .select(
            "id_field",
            F.coalesce("value_rows", F.lit(0)).cast("bigint").alias("value_rows"),
            F.coalesce("non_blank", F.lit(0)).cast("bigint").alias("non_blank"),
        )
    )


def _non_blank_values(tables: Tables, field: int) -> DataFrame:
    values = current_table(tables, "raw_custom_fields_values", ["id_field", "id_obj", "field_value"])
    return values.where((F.col("id_field") == field) & non_blank(F.col("field_value")))


def attribute_duplicates(tables: Tables, field: int = 12) -> DataFrame:
    """Non-blank values of one field against the distinct items holding them."""
    values = _non_blank_values(tables, field)
    per_item = values.groupBy("id_obj").agg(F.count(F.lit(1)).alias("n"))
    return per_item.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("non_blank_rows"),
        F.count(F.col("id_obj")).alias("distinct_items"),
    )


def orphan_attributes(tables: Tables, field: int = 12) -> DataFrame:
    """Non-blank values of a field whose item is in no load of the item table."""
    values = _non_blank_values(tables, field)
    items = tables.raw_subjects.select(F.col("id").alias("_item")).distinct()
    orphans = values.join(items, values["id_obj"] == items["_item"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphans"))


def missing_vehicle_id(tables: Tables, vin_fields: Sequence[int] = (12, 22)) -> DataFrame:
    """All pledged items, and items with no usable VIN value; each item counted once."""
    items = tables.raw_subjects.select(F.col("id")).distinct()
    values = current_table(tables, "raw_custom_fields_values", ["id_field", "id_obj", "field_value"])
    with_vin = (
        values.where(F.col("id_field").isin(*vin_fields) & non_blank(F.col("field_value")))
        .select(F.col("id_obj"))
        .distinct()
    )
    joined = items.join(with_vin, items["id"] == with_vin["id_obj"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(F.col("id_obj").isNull()).alias("items_without_vin"),
    )
