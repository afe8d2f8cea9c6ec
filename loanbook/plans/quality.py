"""Profiling and renewal-chain jobs over the current raw layer, each a function of ``(spark, root)``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import chains, profiling
from loanbook.plans.common import DEFAULT_AS_OF
from loanbook.sources.tables import Tables


def portfolio_counts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts in the source, open loans, open loans with a predecessor pointer."""
    return profiling.portfolio_counts(Tables(spark, root))


def state_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current contracts per known state code."""
    return profiling.state_distribution(Tables(spark, root))


def aging_distribution(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open loans with a due date in five days-past-due buckets."""
    return profiling.aging_distribution(Tables(spark, root), as_of)


def date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Open loans with no due date, and with a zero or negative term."""
    return profiling.date_anomalies(Tables(spark, root))


def term_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Loans of every state per contractual term in days."""
    return profiling.term_histogram(Tables(spark, root))


def active_term_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Open loans per term in days, split by renewal flag."""
    return profiling.active_term_histogram(Tables(spark, root))


def renewal_share_active(spark: SparkSession, root: str) -> DataFrame:
    """Instant share of open loans renewed by either branch."""
    return profiling.renewal_share_active(Tables(spark, root))


def repayment_reach(spark: SparkSession, root: str) -> DataFrame:
    """Loans with an extension payment, beside all loans."""
    return profiling.repayment_reach(Tables(spark, root))


def operation_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current journal operations per kind."""
    return profiling.operation_type_counts(Tables(spark, root))


def exchange_profile(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of exchange rates on loans and exchange flags on terms."""
    return profiling.exchange_profile(Tables(spark, root))


def terms_profile(spark: SparkSession, root: str) -> DataFrame:
    """Six frequency tables over current loan terms."""
    return profiling.terms_profile(Tables(spark, root))


def fee_profile(spark: SparkSession, root: str) -> DataFrame:
    """Open loans per storage-fee type, with storage rate and insurance counts."""
    return profiling.fee_profile(Tables(spark, root))


def state_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current loan states in display order."""
    return profiling.state_catalog(Tables(spark, root))


def field_search(spark: SparkSession, root: str) -> DataFrame:
    """Attribute dictionary fields matching the three preset name searches."""
    return profiling.field_search(Tables(spark, root))


def dictionary_lookup(spark: SparkSession, root: str, ids: Sequence[int] = (10, 12, 15, 22)) -> DataFrame:
    """Attribute dictionary fields by id."""
    return profiling.dictionary_lookup(Tables(spark, root), ids)


def active_with_operation(spark: SparkSession, root: str, kinds: Sequence[int] = (0,)) -> DataFrame:
    """Open loans with a journal operation of the given kinds."""
    return profiling.active_with_operation(Tables(spark, root), kinds)


def attribute_fill(spark: SparkSession, root: str, fields: Sequence[int] = (10, 12, 15, 22)) -> DataFrame:
    """Value and non-blank counts per attribute field."""
    return profiling.attribute_fill(Tables(spark, root), fields)


def attribute_duplicates(spark: SparkSession, root: str, field: int = 12) -> DataFrame:
    """Non-blank values of a field against the distinct items holding them."""
    return profiling.attribute_duplicates(Tables(spark, root), field)


def orphan_attributes(spark: SparkSession, root: str, field: int = 12) -> DataFrame:
    """Non-blank values of a field whose item is unknown."""
    return profiling.orphan_attributes(Tables(spark, root), field)


def missing_vehicle_id(spark: SparkSession, root: str) -> DataFrame:
    """All pledged items and items lacking a usable VIN."""
    return profiling.missing_vehicle_id(Tables(spark, root))


def renewal_chain_depth(spark: SparkSession, root: str, cap: int = chains.DEFAULT_CAP) -> DataFrame:
    """Longest renewal chain, walked up to ``cap`` loans."""
    return chains.renewal_chain_depth(Tables(spark, root), cap)


def renewal_chain_saturation(spark: SparkSession, root: str, cap: int = chains.DEFAULT_CAP) -> DataFrame:
    """Loans whose capped walk still ends on a pointer."""
    return chains.renewal_chain_saturation(Tables(spark, root), cap)


def renewal_chain_members(spark: SparkSession, root: str) -> DataFrame:
    """Loans that are a successor or a predecessor in a chain."""
    return chains.renewal_chain_members(Tables(spark, root))


def renewal_pairs(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Earliest (renewal date, predecessor issue date) pairs."""
    return chains.renewal_pairs(Tables(spark, root), n)


def dangling_renewals(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose predecessor is unknown and no extension payment explains."""
    return chains.dangling_renewals(Tables(spark, root))


def renewal_chain_roots(spark: SparkSession, root: str, cap: int = chains.DEFAULT_CAP) -> DataFrame:
    """Per loan: chain root, depth, and whether the walk was cut by the cap or a dangling pointer."""
    return chains.renewal_chain_roots(Tables(spark, root), cap)
