-- Current contracts of any state per term in days.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1)
SELECT (plan_close_date - contract_date)::BIGINT AS term_days, count(*) AS contracts FROM cur
WHERE plan_close_date IS NOT NULL AND contract_date IS NOT NULL GROUP BY 1
