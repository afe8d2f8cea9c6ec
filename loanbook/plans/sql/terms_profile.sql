-- Six frequency tables over current terms.
WITH t AS (SELECT * FROM raw_contracts_terms QUALIFY row_number() OVER (PARTITION BY id_term ORDER BY loaded_at DESC) = 1)
SELECT 'is_pay_perc_on_future' AS profile, CAST(is_pay_perc_on_future AS VARCHAR) AS value_1, CAST(NULL AS VARCHAR) AS value_2, count(*) AS terms FROM t GROUP BY 2
UNION ALL SELECT 'start_moment', CAST(start_moment AS VARCHAR), NULL, count(*) FROM t GROUP BY 2
UNION ALL SELECT 'id_op', CAST(id_op AS VARCHAR), NULL, count(*) FROM t GROUP BY 2
UNION ALL SELECT 'acc_pay_scheme', acc_pay_scheme, NULL, count(*) FROM t GROUP BY 2
UNION ALL SELECT 'exceed_days_months', CAST(exceed_days AS VARCHAR), CAST(exceed_months AS VARCHAR), count(*) FROM t GROUP BY 2, 3
UNION ALL SELECT 'is_privilege_in_exceed_days', CAST(is_privilege_in_exceed_days AS VARCHAR), NULL, count(*) FROM t GROUP BY 2
