-- Open loans whose status on 2027-01-01 differs from the day before.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), o AS (
  SELECT contract_id, DATE '2027-01-01' - plan_close_date AS d FROM cur WHERE contract_state = 0 AND plan_close_date IS NOT NULL),
s AS (SELECT contract_id,
  CASE WHEN d - 1 <= -7 THEN 'active' WHEN d - 1 <= 1 THEN 'attention' WHEN d - 1 <= 15 THEN 'overdue' WHEN d - 1 <= 31 THEN 'pre_marketing' ELSE 'realization' END AS old_status,
  CASE WHEN d <= -7 THEN 'active' WHEN d <= 1 THEN 'attention' WHEN d <= 15 THEN 'overdue' WHEN d <= 31 THEN 'pre_marketing' ELSE 'realization' END AS new_status
  FROM o)
SELECT CAST(contract_id AS VARCHAR) AS contract_id, old_status, new_status, 'STATUS_CHANGE' AS event_type,
       CAST(contract_id AS VARCHAR) || '|STATUS_CHANGE|2027-01-01' AS idempotency_key
FROM s WHERE old_status <> new_status
