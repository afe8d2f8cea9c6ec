"""The data-quality record: named profiling queries run over the current raw layer.

Every result row is logged as JSON under its query name, so the record has one schema whatever
the queries return.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators import chains, profiling
from loanbook.sources.tables import Tables


def registry(as_of: dt.date) -> dict[str, Callable[[Tables], DataFrame]]:
    """The named profiling queries."""
    return {
        "portfolio_counts": profiling.portfolio_counts,
        "state_distribution": profiling.state_distribution,
        "aging_distribution": lambda t: profiling.aging_distribution(t, as_of),
        "date_anomalies": profiling.date_anomalies,
        "term_histogram": profiling.term_histogram,
        "active_term_histogram": profiling.active_term_histogram,
        "renewal_share_active": profiling.renewal_share_active,
        "repayment_reach": profiling.repayment_reach,
        "operation_type_counts": profiling.operation_type_counts,
        "attribute_fill": profiling.attribute_fill,
        "attribute_duplicates": profiling.attribute_duplicates,
        "orphan_attributes": profiling.orphan_attributes,
        "missing_vehicle_id": profiling.missing_vehicle_id,
        "exchange_profile": profiling.exchange_profile,
        "terms_profile": profiling.terms_profile,
        "fee_profile": profiling.fee_profile,
        "renewal_chain_depth": chains.renewal_chain_depth,
        "renewal_chain_saturation": chains.renewal_chain_saturation,
        "renewal_chain_members": chains.renewal_chain_members,
        "renewal_pairs": chains.renewal_pairs,
        "dangling_renewals": chains.dangling_renewals,
        "active_with_operation": profiling.active_with_operation,
        "field_search": profiling.field_search,
        "dictionary_lookup": profiling.dictionary_lookup,
        "contract_state_catalog": profiling.state_catalog,
    }


def discovery_report(tables: Tables, as_of: dt.date) -> DataFrame:
    """``(query_name, result)`` rows: one JSON object per result row of every named query."""
    parts = [
        query(tables).select(F.lit(name).alias("query_name"), F.to_json(F.struct("*")).alias("result"))
        for name, query in registry(as_of).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
