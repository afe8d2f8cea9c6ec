-- Contracts, open loans (state code OPEN) and open loans carrying a predecessor pointer.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), st AS (SELECT * FROM raw_contract_states QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY loaded_at DESC) = 1), op AS (SELECT c.* FROM cur c JOIN st ON c.contract_state = st.state_id AND st.code = 'OPEN')
SELECT (SELECT count(*) FROM cur) AS contracts, (SELECT count(*) FROM op) AS open_loans,
       (SELECT count(*) FROM op WHERE id_prev_contract IS NOT NULL) AS open_with_prev
