WITH days AS (SELECT unnest(generate_series(DATE '2026-09-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day),
loans AS (
  SELECT contract_id, arg_max(struct_pack(s := contract_state, p := plan_close_date), loaded_at) AS r
  FROM raw_contracts GROUP BY contract_id),
daily AS (SELECT contract_id, day, day - r.p AS late FROM loans, days WHERE r.s = 0 AND r.p IS NOT NULL),
expected AS (
  SELECT contract_id, day, 'STATUS_CHANGE' AS event_type FROM daily WHERE late IN (-6, 2, 16, 32)
  UNION ALL SELECT contract_id, day, 'PRE_MARKETING_START' FROM daily WHERE late = 16
  UNION ALL SELECT contract_id, day, 'REALIZATION_START' FROM daily WHERE late = 32),
e AS (SELECT contract_id::VARCHAR AS contract_id, event_type, contract_id || '|' || event_type || '|' || day AS k FROM expected),
l AS (
  SELECT idempotency_key AS k, min(contract_id) AS contract_id, min(event_type) AS event_type, count(DISTINCT event_id) AS n
  FROM loan_events
  WHERE event_type IN ('STATUS_CHANGE', 'PRE_MARKETING_START', 'REALIZATION_START')
    AND "timestamp"::TIMESTAMP::DATE BETWEEN DATE '2026-09-01' AND DATE '2026-12-31'
  GROUP BY idempotency_key)
SELECT coalesce(e.k, l.k) AS idempotency_key, coalesce(e.contract_id, l.contract_id) AS contract_id,
  coalesce(e.event_type, l.event_type) AS event_type,
  CASE WHEN l.k IS NULL THEN 'missing' WHEN e.k IS NULL THEN 'unexpected' ELSE 'logged' END AS outcome, coalesce(n, 0) AS times_logged
FROM e FULL JOIN l ON e.k = l.k
