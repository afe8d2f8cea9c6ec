-- Open loans as of 2027-01-01 with days past due, decoded state, renewal and status.
WITH cur AS (
    SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1
), st AS (
    SELECT * FROM raw_contract_states QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY loaded_at DESC) = 1
), rep AS (
    SELECT deposit_id, max(op_date) AS repayment_date FROM raw_operations
    WHERE op_vid = 0 AND deposit_id IS NOT NULL GROUP BY deposit_id
), base AS (
    SELECT c.contract_id, c.contract_date AS issue_date, c.plan_close_date AS due_date,
           (DATE '2027-01-01' - c.plan_close_date)::BIGINT AS offset_days,
           st.code AS status_raw,
           (c.id_prev_contract IS NOT NULL OR rep.deposit_id IS NOT NULL) AS renewed,
           CASE
             WHEN c.id_prev_contract IS NOT NULL AND rep.repayment_date IS NOT NULL
               THEN greatest(c.contract_date, rep.repayment_date)
             WHEN c.id_prev_contract IS NOT NULL THEN c.contract_date
             ELSE rep.repayment_date
           END AS renewed_date
    FROM cur c
    LEFT JOIN st ON c.contract_state = st.state_id
    LEFT JOIN rep ON rep.deposit_id = c.contract_id
    WHERE c.contract_state = 0
)
SELECT contract_id, issue_date, due_date, offset_days, status_raw, renewed, renewed_date,
       CASE WHEN offset_days IS NULL THEN NULL
            WHEN offset_days <= -7 THEN 'active'
            WHEN offset_days <= 1 THEN 'attention'
            WHEN offset_days <= 15 THEN 'overdue'
            WHEN offset_days <= 31 THEN 'pre_marketing'
            ELSE 'realization' END AS status,
       CAST(NULL AS VARCHAR) AS client_name, CAST(NULL AS VARCHAR) AS vehicle_id,
       CAST(NULL AS VARCHAR) AS vehicle_make, CAST(NULL AS VARCHAR) AS vehicle_model,
       CAST(NULL AS BIGINT) AS vehicle_year
FROM base
