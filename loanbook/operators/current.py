"""Current rows of the append-only raw layer.

Every load appends a full copy of each source table, so a key repeats once per load that saw
it. The current row of a key is the one with the greatest ``loaded_at``; rows tied there are
identical copies, so any one of them is the answer. A key that vanishes from later loads keeps
its last row.

The reduction is a grouped ``max_by`` rather than a ranking window: it is a declarative
aggregate, so Spark combines partial results map-side before the shuffle. A key that holds a
large share of all rows (a hot loan loaded every day) therefore ships one row per map task,
not all of its copies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.sources.tables import RAW_TABLE_KEYS, Tables
from loanbook.storage import stored


def _fixed_width(kind: T.DataType) -> bool:
    return isinstance(kind, (T.NumericType, T.DateType, T.TimestampType, T.BooleanType))


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str = "loaded_at",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Newest row per key by ``order``; rows with a NULL key are dropped.

    ``columns`` limits the carried columns (the key and order columns are always kept), so a
    caller that needs three columns of a wide table does not shuffle the rest.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    carried = list(columns) if columns is not None else list(df.columns)
    carried = [c for c in carried if c not in keys]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    if not carried:
        return df.where(not_null).select(*keys).distinct()
    if all(_fixed_width(df.schema[c].dataType) for c in carried):
        # rows tied on the order are copies, so each column can be picked by itself; that lets Spark hash, not sort
        return df.where(not_null).groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in carried])
    row = F.struct(*[F.col(c) for c in carried])
    return (
        df.where(not_null)
        .groupBy(*keys)
        .agg(F.max_by(row, F.col(order)).alias("_current"))
        .select(*keys, "_current.*")
    )


def latest_after_load(df: DataFrame, key: str, since: dt.datetime, order: str = "loaded_at") -> DataFrame:
    """The rows of :func:`latest_per_key`, for a table that just got a load of nearly all keys at ``since``.

    The only row that a key has from then on is its current one, so it need not be compared with the key's other rows.
    That is found out from the keys alone; whole rows are shuffled only for the other keys, which are few: those that
    the load lacks or holds more than once.
    """
    recent = F.col(order) >= F.lit(since).cast("timestamp")
    known = df.where(F.col(key).isNotNull())
    others = stored(known.groupBy(key).agg(F.count_if(recent).alias("rows")).where("rows != 1").select(key), "keys-to-compare")
    settled = known.where(recent).join(others, key, "left_anti")
    return latest_per_key(known.join(others, key, "left_semi"), key, order).unionByName(settled)


def current_table(tables: Tables, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current view of raw table ``name`` keyed by its source key."""
    return latest_per_key(getattr(tables, name), RAW_TABLE_KEYS[name], columns=columns)


def current_contracts(tables: Tables, columns: Sequence[str] | None = None) -> DataFrame:
    return current_table(tables, "raw_contracts", columns)


def current_states(tables: Tables) -> DataFrame:
    return current_table(tables, "raw_contract_states", ["code", "sort_order"])
