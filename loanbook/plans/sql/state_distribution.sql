-- Current contracts per known state.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), st AS (SELECT * FROM raw_contract_states QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY loaded_at DESC) = 1)
SELECT st.state_id, st.code, count(*) AS contracts FROM cur JOIN st ON cur.contract_state = st.state_id GROUP BY ALL
