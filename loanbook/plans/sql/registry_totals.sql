-- Open loans (state id 0) and principal per status as of 2027-01-01, and in total.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), o AS (
  SELECT deposit_sum, CASE WHEN plan_close_date IS NULL THEN NULL
    WHEN DATE '2027-01-01' - plan_close_date <= -7 THEN 'active'
    WHEN DATE '2027-01-01' - plan_close_date <= 1 THEN 'attention'
    WHEN DATE '2027-01-01' - plan_close_date <= 15 THEN 'overdue'
    WHEN DATE '2027-01-01' - plan_close_date <= 31 THEN 'pre_marketing' ELSE 'realization' END AS status
  FROM cur WHERE contract_state = 0)
SELECT 'status' AS level, status, count(*) AS loans, coalesce(sum(deposit_sum), 0) / 100.0 AS principal FROM o GROUP BY status
UNION ALL
SELECT 'total', NULL, count(*), coalesce(sum(deposit_sum), 0) / 100.0 FROM o
