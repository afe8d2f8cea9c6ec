"""Small hand-built tables for tests, written as Parquet under a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

LOADED = dt.datetime(2026, 3, 1, 4, 0, 0)

CONTRACT_SCHEMA = (
    "contract_id bigint, contract_state bigint, contract_date date, id_prev_contract bigint, "
    "plan_close_date date, deposit_sum bigint, contract_num string, exchange_rate bigint, contract_close date, "
    "loaded_at timestamp, source_blob string"
)
STATE_SCHEMA = "state_id bigint, code string, sort_order bigint, loaded_at timestamp, source_blob string"
OPERATION_SCHEMA = "op_id bigint, deposit_id bigint, op_vid bigint, op_date date, loaded_at timestamp, source_blob string"

STATES = [(0, "OPEN", 10), (1, "CLOSED", 60), (2, "SALED", 50), (3, "ONSALE", 30), (4, "SENT2CO", 40), (5, "SHOP", 20)]


def d(month: int, day: int, year: int = 2026) -> dt.date:
    return dt.date(year, month, day)


def contract(cid, state, issued, due, prev=None, deposit_sum=100000, loaded_at=LOADED, close=None):
    return (cid, state, issued, prev, due, deposit_sum, f"N-{cid} ", 1, close, loaded_at, "snapshots/test/CONTRACTS.ndjson")


def write_tables(spark: SparkSession, contracts, operations=(), states=STATES, extra: dict | None = None) -> str:
    root = tempfile.mkdtemp(prefix="loanbook-tables-")
    spark.createDataFrame(list(contracts), CONTRACT_SCHEMA).write.parquet(os.path.join(root, "raw_contracts.parquet"))
    spark.createDataFrame(
        [(s, c, o, LOADED, "snapshots/test/CONTRACT_STATES.ndjson") for s, c, o in states], STATE_SCHEMA
    ).write.parquet(os.path.join(root, "raw_contract_states.parquet"))
    spark.createDataFrame(
        [(i, dep, kind, day, LOADED, "snapshots/test/OPERATIONS.ndjson") for i, dep, kind, day in operations] or [],
        OPERATION_SCHEMA,
    ).write.parquet(os.path.join(root, "raw_operations.parquet"))
    for name, (rows, schema) in (extra or {}).items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def six_loans(spark: SparkSession) -> str:
    """Six open loans: a reopen chain 1 <- 2 <- 4, extension payments on 3 and 4, a close on 5."""
    contracts = [
        contract(1, 0, d(1, 1), d(1, 30)),
        contract(2, 0, d(2, 1), d(3, 1), prev=1),
        contract(3, 0, d(1, 5), d(2, 4)),
        contract(4, 0, d(2, 10), d(3, 12), prev=2),
        contract(5, 0, d(1, 1), d(1, 30)),
        contract(6, 0, d(1, 1), d(1, 30)),
    ]
    operations = [(1, 3, 0, d(2, 1)), (2, 4, 0, d(2, 15)), (3, 4, 0, d(3, 5)), (4, 5, 2, d(2, 1))]
    return write_tables(spark, contracts, operations)
