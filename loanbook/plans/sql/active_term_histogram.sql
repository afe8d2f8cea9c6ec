-- Open loans per term in days and renewal flag.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), st AS (SELECT * FROM raw_contract_states QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY loaded_at DESC) = 1), op AS (SELECT c.* FROM cur c JOIN st ON c.contract_state = st.state_id AND st.code = 'OPEN'), rep AS (SELECT DISTINCT deposit_id FROM raw_operations WHERE op_vid = 0 AND deposit_id IS NOT NULL)
SELECT (plan_close_date - contract_date)::BIGINT AS term_days,
       CASE WHEN id_prev_contract IS NOT NULL OR rep.deposit_id IS NOT NULL THEN 1 ELSE 0 END::BIGINT AS renewed_flag,
       count(*) AS loans
FROM op LEFT JOIN rep ON rep.deposit_id = op.contract_id
WHERE plan_close_date IS NOT NULL AND contract_date IS NOT NULL GROUP BY 1, 2
