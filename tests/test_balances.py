import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loanbook.operators.balances import accrue, reconcile_balances
from loanbook.sources.tables import Tables
from tests.builders import LOADED, contract, d, write_tables

SCHEMA = (
    "contract_id bigint, issue_date date, due_date date, principal decimal(18,2), deposit_perc decimal(19,5), "
    "penalty_perc decimal(19,5), penalty_days bigint, min_perc_days bigint, storage_type bigint, storage_val decimal(19,5), "
    "storage_min_days bigint, is_perc_stop_w_pen bigint, is_storage_stop_w_pen bigint, is_penal_from_ret_sum bigint"
)


def test_accrual_reference_point(spark):
    issue = dt.date(2025, 1, 1)
    as_of = issue + dt.timedelta(days=421)
    row = (1, issue, as_of + dt.timedelta(days=60), Decimal("2000.00"), Decimal("2.49990"), Decimal("0.3"), 30, 10, 3,
           Decimal("0.05"), 10, 1, 1, 0)
    out = accrue(spark.createDataFrame([row], SCHEMA), F.lit(as_of)).first()
    assert out["interest"] == Decimal("701.64")
    assert out["storage"] == Decimal("14.03")
    assert out["penalty"] == Decimal("0.00")
    assert out["balance"] == Decimal("2715.67")
    assert out["confirmed"] is False


def test_reconciliation_accrues_since_the_last_payment(spark):
    """A loan of 1,000 at 3 % a month that paid ten days before its last operation owes ten days of interest then."""
    terms = "id_term long, contract_id long, deposit_perc decimal(19,5), penalty_perc decimal(19,5), penalty_days long, min_perc_days long, " \
            "storage_type long, storage_val decimal(19,5), storage_min_days long, is_perc_stop_w_pen long, is_storage_stop_w_pen long, " \
            "is_penal_from_ret_sum long, loaded_at timestamp"
    journal = "op_id long, deposit_id long, op_vid long, op_date date, op_rest_base long, op_rest_perc_main long, " \
              "op_rest_storage_main long, op_rest_penalty_main long, loaded_at timestamp"
    root = write_tables(spark, [contract(1, 0, d(1, 1), d(6, 1))])
    tables = Tables(spark, root).with_tables(
        raw_contracts_terms=spark.createDataFrame([(1, 1, Decimal(3), Decimal(0), 0, 30, 1, Decimal(0), 0, 0, 0, 0, LOADED)], terms),
        raw_operations=spark.createDataFrame(
            [(1, 1, 0, d(2, 1), 100000, 0, 0, 0, LOADED), (2, 1, 7, d(2, 11), 100000, 1000, 0, 0, LOADED)], journal
        ),
    )
    found = reconcile_balances(tables).first()
    assert (found.compared, found.within_tolerance, found.max_abs_rel_diff) == (1, 1, 0.0)
