WITH days AS (SELECT unnest(generate_series(DATE '2026-09-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day),
days_loads AS (
  SELECT day, (SELECT max(loaded_at) FROM raw_contracts WHERE loaded_at::TIMESTAMP < day + INTERVAL 1 DAY) AS newest FROM days),
loads AS (SELECT DISTINCT contract_id, loaded_at, contract_state, plan_close_date, deposit_sum FROM raw_contracts),
known AS (
  SELECT day, contract_id, arg_max(struct_pack(s := contract_state, p := plan_close_date, d := deposit_sum), loaded_at) AS r
  FROM days_loads JOIN loads ON loaded_at <= newest GROUP BY day, contract_id),
open AS (SELECT day, r.d AS d, day - r.p AS late FROM known WHERE r.s = 0)
SELECT day, CASE WHEN late IS NULL THEN 'unknown' WHEN late < -6 THEN 'active' WHEN late < 2 THEN 'attention'
  WHEN late < 16 THEN 'overdue' WHEN late < 32 THEN 'pre_marketing' ELSE 'realization' END AS status,
  count(*) AS loans, (sum(coalesce(d, 0)) / 100)::DECIMAL(18, 2) AS principal
FROM open GROUP BY ALL
