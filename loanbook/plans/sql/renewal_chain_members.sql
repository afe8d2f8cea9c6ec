-- Current contracts that have a predecessor or are one.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1)
SELECT count(*) AS members FROM cur WHERE id_prev_contract IS NOT NULL
  OR contract_id IN (SELECT id_prev_contract FROM cur WHERE id_prev_contract IS NOT NULL)
