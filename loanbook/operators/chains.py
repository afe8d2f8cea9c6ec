"""Renewal chains: predecessor pointers between loans, walked with pointer doubling.

A loan's walk starts at the loan and follows ``id_prev_contract`` while it names a current
contract, stopping once ``cap`` loans are on the walk; a cycle simply runs to the cap.

Instead of ``cap - 1`` chained self-joins, the walk is built by pointer doubling: a table
``J_k`` maps each loan to where a walk of up to ``2**k`` steps ends and how many steps it took,
and ``J_{k+1}`` is ``J_k`` joined with itself. ``cap - 1`` steps are then the composition of the
``J_k`` for the set bits of ``cap - 1``, so the number of shuffles grows with ``log2(cap)``.
Every join is an equi-join on a unique loan key, so no step fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.current import current_contracts
from loanbook.operators.loans import EXTENSION_PAYMENT_KIND
from loanbook.sources.tables import Tables
from loanbook.storage import settled

DEFAULT_CAP = 10
# Deeper walks than this many doubling levels are cut from their lineage at each level.
_LEVELS_BEFORE_CHECKPOINT = 3


def resolve_pointers(contracts: DataFrame) -> DataFrame:
    """``(contract_id, id_prev_contract, next_id)``: ``next_id`` is the predecessor when it is a
    current contract, else NULL."""
    ids = contracts.select(F.col("contract_id").alias("next_id"))
    pointers = contracts.select("contract_id", "id_prev_contract")
    # most loans have no predecessor; joined, they would all meet in one partition
    first = pointers.where(F.col("id_prev_contract").isNull()).withColumn("next_id", F.lit(None).cast("bigint"))
    return pointers.where(F.col("id_prev_contract").isNotNull()).join(
        ids, F.col("id_prev_contract") == F.col("next_id"), "left"
    ).unionByName(first)


def _maybe_checkpoint(df: DataFrame, level: int) -> DataFrame:
    """Cut the lineage of a deep walk."""
    return df if level < _LEVELS_BEFORE_CHECKPOINT else settled(df)


def _compose(left: DataFrame, jump: DataFrame, span: int) -> DataFrame:
    """Continue walks in ``left`` (node, end, steps, done) by one ``jump`` table of ``span`` steps."""
    j = jump.select(F.col("node").alias("_j_node"), F.col("end").alias("_j_end"), F.col("steps").alias("_j_steps"))
    joined = left.join(j, (left["end"] == j["_j_node"]) & ~left["done"], "left")
    moved = F.col("_j_node").isNotNull()
    return joined.select(
        "node",
        F.when(moved, F.col("_j_end")).otherwise(F.col("end")).alias("end"),
        (F.col("steps") + F.when(moved, F.col("_j_steps")).otherwise(F.lit(0))).alias("steps"),
        (F.col("done") | (moved & (F.col("_j_steps") < span))).alias("done"),
    )


def chain_walks(contracts: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per current contract: ``root_id`` (last loan on its walk), ``depth``, ``saturated``, ``dangling``.

    ``saturated``: the walk holds ``cap`` loans and the root still carries a pointer.
    ``dangling``: not saturated, and the root's pointer names no current contract.
    """
    if cap < 1:
        raise ValueError("cap must be at least 1")
    pointers = resolve_pointers(contracts)
    # J_0: one step where the pointer resolves.
    jump = pointers.select(
        F.col("contract_id").alias("node"),
        F.coalesce(F.col("next_id"), F.col("contract_id")).alias("end"),
        F.when(F.col("next_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("steps"),
    )
    steps_needed = cap - 1
    levels = {0: jump}
    level = 0
    while (1 << (level + 1)) <= steps_needed:
        span = 1 << level
        walk = jump.withColumn("done", F.col("steps") < span)
        jump = _maybe_checkpoint(_compose(walk, jump, span).drop("done"), level + 1)
        level += 1
        levels[level] = jump
    if steps_needed == 0:
        walk = pointers.select(
            F.col("contract_id").alias("node"), F.col("contract_id").alias("end"), F.lit(0).alias("steps")
        ).withColumn("done", F.lit(True))
    else:
        bits = [k for k in range(level, -1, -1) if steps_needed & (1 << k)]
        first = bits[0]
        walk = levels[first].withColumn("done", F.col("steps") < (1 << first))
        for k in bits[1:]:
            walk = _compose(walk, levels[k], 1 << k)
    ends = pointers.select(
        F.col("contract_id").alias("_end_id"),
        F.col("id_prev_contract").alias("_end_prev"),
    )
    out = walk.join(ends, walk["end"] == ends["_end_id"], "left")
    depth = (F.col("steps") + 1).cast("bigint")
    has_pointer = F.col("_end_prev").isNotNull()
    saturated = (depth == cap) & has_pointer
    return out.select(
        F.col("node").alias("contract_id"),
        F.col("end").alias("root_id"),
        depth.alias("depth"),
        saturated.alias("saturated"),
        (~saturated & has_pointer).alias("dangling"),
    )


def renewal_chain_roots(tables: Tables, cap: int = DEFAULT_CAP) -> DataFrame:
    return chain_walks(current_contracts(tables, ["id_prev_contract"]), cap)


def renewal_chain_depth(tables: Tables, cap: int = DEFAULT_CAP) -> DataFrame:
    """Longest chain over all current contracts; NULL with no contracts."""
    return renewal_chain_roots(tables, cap).agg(F.max("depth").alias("max_chain"))


def renewal_chain_saturation(tables: Tables, cap: int = DEFAULT_CAP) -> DataFrame:
    """Loans whose capped walk still ends on a pointer: the longest chain is a lower bound."""
    return renewal_chain_roots(tables, cap).agg(F.count_if(F.col("saturated")).alias("saturated"))


def renewal_chain_members(tables: Tables) -> DataFrame:
    """Current contracts that have a predecessor or are one."""
    contracts = current_contracts(tables, ["id_prev_contract"])
    parents = contracts.select(F.col("id_prev_contract").alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    joined = contracts.join(parents, contracts["contract_id"] == parents["_parent"], "left")
    return joined.agg(
        F.count_if(F.col("id_prev_contract").isNotNull() | F.col("_parent").isNotNull()).alias("members")
    )


def renewal_pairs(tables: Tables, n: int = 20) -> DataFrame:
    """The ``n`` earliest (renewal date, predecessor issue date) pairs, without identifiers."""
    contracts = current_contracts(tables, ["id_prev_contract", "contract_date"])
    prev = contracts.select(F.col("contract_id").alias("_prev_id"), F.col("contract_date").alias("prev_date"))
    pairs = contracts.join(prev, contracts["id_prev_contract"] == prev["_prev_id"], "inner").select(
        F.col("contract_date").alias("new_date"), "prev_date"
    )
    return pairs.where(F.col("new_date").isNotNull() & F.col("prev_date").isNotNull()).orderBy(
        "new_date", "prev_date"
    ).limit(n)


def dangling_renewals(tables: Tables) -> DataFrame:
    """Loans whose predecessor pointer resolves nowhere and no extension payment explains."""
    contracts = current_contracts(tables, ["id_prev_contract", "contract_state", "contract_date"])
    known = contracts.select(F.col("contract_id").alias("_known"))
    paid = tables.raw_operations.where(F.col("op_vid") == EXTENSION_PAYMENT_KIND).select(
        F.col("deposit_id").alias("_paid")
    ).distinct()
    out = (
        contracts.where(F.col("id_prev_contract").isNotNull())
        .join(known, F.col("id_prev_contract") == F.col("_known"), "left_anti")
        .join(paid, F.col("contract_id") == F.col("_paid"), "left_anti")
    )
    return out.select("contract_id", "id_prev_contract", "contract_state", "contract_date")
