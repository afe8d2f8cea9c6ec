-- Open loans renewed by either branch, all open loans, and the share.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), st AS (SELECT * FROM raw_contract_states QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY loaded_at DESC) = 1), op AS (SELECT c.* FROM cur c JOIN st ON c.contract_state = st.state_id AND st.code = 'OPEN'), rep AS (SELECT DISTINCT deposit_id FROM raw_operations WHERE op_vid = 0 AND deposit_id IS NOT NULL), f AS (
  SELECT count(*) FILTER (WHERE id_prev_contract IS NOT NULL OR rep.deposit_id IS NOT NULL) AS renewed_open,
         count(*) AS open_total FROM op LEFT JOIN rep ON rep.deposit_id = op.contract_id)
SELECT renewed_open, open_total, CASE WHEN open_total > 0 THEN renewed_open / open_total END AS share FROM f
