-- Open loans with an extension payment.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), st AS (SELECT * FROM raw_contract_states QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY loaded_at DESC) = 1), op AS (SELECT c.* FROM cur c JOIN st ON c.contract_state = st.state_id AND st.code = 'OPEN')
SELECT [0::BIGINT] AS kinds, count(*) AS loans FROM op WHERE contract_id IN (SELECT deposit_id FROM raw_operations WHERE op_vid = 0)
