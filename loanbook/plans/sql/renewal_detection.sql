-- Per loan of any state: renewal by reopening, by extension payment, and the later date.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), rep AS (SELECT deposit_id, max(op_date) AS d FROM raw_operations WHERE op_vid = 0 AND deposit_id IS NOT NULL GROUP BY 1)
SELECT contract_id, id_prev_contract IS NOT NULL AS renewed_reopen, rep.deposit_id IS NOT NULL AS renewed_repayment,
  (id_prev_contract IS NOT NULL OR rep.deposit_id IS NOT NULL) AS renewed,
  CASE WHEN id_prev_contract IS NOT NULL AND rep.d IS NOT NULL THEN greatest(contract_date, rep.d)
       WHEN id_prev_contract IS NOT NULL THEN contract_date ELSE rep.d END AS renewed_date
FROM cur LEFT JOIN rep ON rep.deposit_id = cur.contract_id
