-- Twenty earliest (renewal date, predecessor issue date) pairs.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1)
SELECT c.contract_date AS new_date, p.contract_date AS prev_date FROM cur c JOIN cur p ON p.contract_id = c.id_prev_contract
WHERE c.contract_date IS NOT NULL AND p.contract_date IS NOT NULL ORDER BY 1, 2 LIMIT 20
