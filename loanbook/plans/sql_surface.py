"""SQL surface: the day-offset and status functions and the loan views, for SQL users.

The functions are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so queries that use
them stay in Catalyst and code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import loans
from loanbook.operators.current import current_contracts, current_states
from loanbook.plans.common import DEFAULT_AS_OF
from loanbook.policy import DEFAULT_POLICY, Policy
from loanbook.sources.tables import Tables


def register_functions(spark: SparkSession, policy: Policy = DEFAULT_POLICY) -> None:
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION offset_days(as_of DATE, due DATE) RETURNS BIGINT "
        "RETURN CAST(datediff(as_of, due) AS BIGINT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION loan_status(offset BIGINT) RETURNS STRING RETURN "
        "CASE WHEN offset IS NULL THEN NULL "
        f"WHEN offset < {policy.attention_from} THEN 'active' "
        f"WHEN offset < {policy.overdue_from} THEN 'attention' "
        f"WHEN offset < {policy.pre_marketing_from} THEN 'overdue' "
        f"WHEN offset < {policy.realization_from} THEN 'pre_marketing' "
        "ELSE 'realization' END"
    )


def register_views(spark: SparkSession, root: str, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> None:
    """Temporary views: current_contracts, current_states, renewal_detection, canonical_loans."""
    tables = Tables(spark, root)
    register_functions(spark, policy)
    current_contracts(tables).createOrReplaceTempView("current_contracts")
    current_states(tables).createOrReplaceTempView("current_states")
    loans.renewal_detection(tables).createOrReplaceTempView("renewal_detection")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY VIEW canonical_loans AS
        SELECT c.contract_id,
               c.contract_date AS issue_date,
               c.plan_close_date AS due_date,
               offset_days(DATE'{as_of.isoformat()}', c.plan_close_date) AS offset_days,
               s.code AS status_raw,
               r.renewed,
               r.renewed_date,
               loan_status(offset_days(DATE'{as_of.isoformat()}', c.plan_close_date)) AS status,
               CAST(NULL AS STRING) AS client_name,
               CAST(NULL AS STRING) AS vehicle_id,
               CAST(NULL AS STRING) AS vehicle_make,
               CAST(NULL AS STRING) AS vehicle_model,
               CAST(NULL AS BIGINT) AS vehicle_year
        FROM current_contracts c
        LEFT JOIN current_states s ON c.contract_state = s.state_id
        JOIN renewal_detection r ON r.contract_id = c.contract_id
        WHERE c.contract_state = 0
        """
    )


def sql_views(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Register the SQL functions and views, and return every row of the canonical view."""
    register_views(spark, root, as_of, policy)
    return spark.table("canonical_loans")
