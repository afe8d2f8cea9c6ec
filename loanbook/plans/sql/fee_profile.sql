-- Open loans per storage type of their latest current term.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), st AS (SELECT * FROM raw_contract_states QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY loaded_at DESC) = 1), op AS (SELECT c.* FROM cur c JOIN st ON c.contract_state = st.state_id AND st.code = 'OPEN'),
t AS (SELECT * FROM raw_contracts_terms QUALIFY row_number() OVER (PARTITION BY id_term ORDER BY loaded_at DESC) = 1),
lt AS (SELECT * FROM t WHERE contract_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY id_term DESC) = 1)
SELECT lt.storage_type, count(*) AS open_loans, count(*) FILTER (WHERE lt.storage_val > 0) AS with_storage_rate,
       count(*) FILTER (WHERE lt.insure_val > 0) AS with_insurance
FROM op LEFT JOIN lt ON lt.contract_id = op.contract_id GROUP BY 1
