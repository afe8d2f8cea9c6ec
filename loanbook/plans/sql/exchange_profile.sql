-- Exchange-rate frequencies on loans and exchange-flag pairs on matched terms.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), t AS (SELECT * FROM raw_contracts_terms QUALIFY row_number() OVER (PARTITION BY id_term ORDER BY loaded_at DESC) = 1)
SELECT 'exchange_rate' AS dimension, exchange_rate AS value_1, CAST(NULL AS BIGINT) AS value_2, count(*) AS rows FROM cur GROUP BY exchange_rate
UNION ALL
SELECT 'exchange_flags', use_exchange, use_exchange_if_increase, count(*) FROM t WHERE contract_id IN (SELECT contract_id FROM cur) GROUP BY 2, 3
