import datetime as dt

from pyspark.sql import functions as F

from loanbook.functions.status import loan_status, notify_roles
from loanbook.operators import chains, loans, profiling
from loanbook.sources.tables import Tables
from tests.builders import LOADED, contract, d, six_loans, write_tables


def rows_by_id(df, key="contract_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_renewal_flags_and_dates(spark):
    tables = Tables(spark, six_loans(spark))
    got = rows_by_id(loans.renewal_detection(tables))
    expected = {
        1: (False, None),
        2: (True, d(2, 1)),
        3: (True, d(2, 1)),
        4: (True, d(3, 5)),
        5: (False, None),
        6: (False, None),
    }
    for cid, (renewed, when) in expected.items():
        assert got[cid]["renewed"] is renewed
        assert got[cid]["renewed_date"] == when


def test_chain_figures_on_six_loans(spark):
    tables = Tables(spark, six_loans(spark))
    assert chains.renewal_chain_depth(tables).first()["max_chain"] == 3
    assert chains.renewal_chain_saturation(tables).first()["saturated"] == 0
    assert chains.renewal_chain_members(tables).first()["members"] == 3
    assert chains.dangling_renewals(tables).count() == 0
    share = profiling.renewal_share_active(tables).first()
    assert (share["renewed_open"], share["open_total"]) == (3, 6)


def test_latest_load_wins_and_closed_later_is_out(spark):
    later = LOADED + dt.timedelta(days=1)
    root = write_tables(
        spark,
        [
            contract(10, 0, d(1, 1), d(1, 30)),
            contract(10, 0, d(1, 1), d(2, 28), loaded_at=later),  # the later load moves the due date
            contract(11, 0, d(1, 1), d(1, 30)),
            contract(11, 1, d(1, 1), d(1, 30), loaded_at=later),  # closed by the later load
        ],
    )
    out = rows_by_id(loans.canonical_loans(Tables(spark, root), dt.date(2026, 3, 1)))
    assert set(out) == {10}
    assert out[10]["due_date"] == d(2, 28)
    assert out[10]["status_raw"] == "OPEN"
    for col in ("client_name", "vehicle_id", "vehicle_make", "vehicle_model", "vehicle_year"):
        assert out[10][col] is None


def test_dangling_parent_counts_as_renewed_on_issue_date(spark):
    root = write_tables(spark, [contract(20, 0, d(2, 1), d(3, 1), prev=99)])
    got = rows_by_id(loans.renewal_detection(Tables(spark, root)))
    assert got[20]["renewed"] is True and got[20]["renewed_date"] == d(2, 1)
    dangling = chains.dangling_renewals(Tables(spark, root)).collect()
    assert [r["contract_id"] for r in dangling] == [20]


def test_status_bands_and_roles(spark):
    cases = {
        -7: ("active", []),
        -6: ("attention", ["manager"]),
        1: ("attention", ["manager"]),
        2: ("overdue", ["manager", "owner"]),
        16: ("pre_marketing", ["assessor", "owner"]),
        32: ("realization", ["assessor", "owner"]),
        39: ("realization", ["owner"]),
        40: ("realization", ["assessor", "owner"]),
        46: ("realization", ["owner"]),
        62: ("realization", ["owner"]),
    }
    df = spark.createDataFrame([(k,) for k in cases], "o bigint")
    got = {r["o"]: (r["s"], r["r"]) for r in df.select("o", loan_status("o").alias("s"), notify_roles("o").alias("r")).collect()}
    assert got == {k: (s, r) for k, (s, r) in cases.items()}


def test_status_matches_sql_function_over_sweep(spark):
    from loanbook.plans.sql_surface import register_functions

    register_functions(spark)
    df = spark.range(-10, 71).select(F.col("id").alias("o"))
    mismatches = df.where(~loan_status(F.col("o")).eqNullSafe(F.expr("loan_status(o)")))
    assert mismatches.count() == 0
    assert df.select(loan_status(F.lit(None).cast("bigint")).alias("s")).first()["s"] is None
