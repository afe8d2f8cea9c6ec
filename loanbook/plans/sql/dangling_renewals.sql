-- Loans with an unresolved predecessor and no extension payment.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1)
SELECT contract_id, id_prev_contract, contract_state, contract_date FROM cur
WHERE id_prev_contract IS NOT NULL AND id_prev_contract NOT IN (SELECT contract_id FROM cur)
  AND contract_id NOT IN (SELECT deposit_id FROM raw_operations WHERE op_vid = 0 AND deposit_id IS NOT NULL)
