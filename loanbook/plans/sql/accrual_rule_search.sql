WITH c AS (SELECT DISTINCT ON (contract_id) * FROM raw_contracts ORDER BY contract_id, loaded_at DESC),
t0 AS (SELECT DISTINCT ON (id_term) * FROM raw_contracts_terms ORDER BY id_term, loaded_at DESC),
t AS (SELECT DISTINCT ON (contract_id) * FROM t0 ORDER BY contract_id, id_term DESC),
o0 AS (SELECT DISTINCT ON (op_id) * FROM raw_operations ORDER BY op_id, loaded_at DESC),
o AS (
  SELECT *, lag(op_date) OVER w AS previous, row_number() OVER (PARTITION BY deposit_id ORDER BY op_date DESC, op_id DESC) AS place
  FROM o0 WHERE op_vid IN (0, 1, 2) AND op_date IS NOT NULL WINDOW w AS (PARTITION BY deposit_id ORDER BY op_date, op_id)),
x AS (
  SELECT c.contract_id, t.storage_type, c.deposit_sum::DOUBLE AS p, o.op_date, c.contract_date AS issued, coalesce(o.previous, c.contract_date) AS paid,
    o.op_perc_sum_main + o.op_rest_perc_main + o.op_penalty_sum + o.op_rest_penalty_main AS charged,
    greatest(0, CASE WHEN t.penalty_days IS NULL OR c.plan_close_date IS NULL THEN NULL ELSE o.op_date - c.plan_close_date - t.penalty_days END) AS late,
    t.penalty_days, c.plan_close_date, t.deposit_perc::DOUBLE AS rate, t.penalty_perc::DOUBLE AS fine, t.min_perc_days AS least,
    t.is_perc_stop_w_pen AS stops, t.is_penal_from_ret_sum AS on_interest
  FROM c JOIN o ON o.deposit_id = c.contract_id AND o.place = 1 JOIN t ON t.contract_id = c.contract_id WHERE c.deposit_sum > 0),
v AS (
  SELECT *, unnest(['issue', 'issue', 'payment', 'payment']) AS start, unnest(['terms', 'fixed', 'terms', 'fixed']) AS penalty FROM x
  WHERE issued IS NOT NULL AND charged IS NOT NULL AND penalty_days IS NOT NULL AND plan_close_date IS NOT NULL AND rate IS NOT NULL
    AND fine IS NOT NULL AND least IS NOT NULL AND stops IS NOT NULL AND on_interest IS NOT NULL),
i AS (
  SELECT *, p * rate / 3000 * greatest(least, op_date - CASE start WHEN 'issue' THEN issued ELSE paid END
    - CASE WHEN stops = 1 THEN late ELSE 0 END) AS interest FROM v),
b AS (SELECT *, p + CASE WHEN on_interest = 1 THEN interest ELSE 0 END AS base FROM i),
e AS (
  SELECT *, abs(interest - charged + CASE WHEN penalty = 'terms' THEN base * fine / 100 * late
    ELSE base * 0.003 * late + CASE WHEN late > 0 THEN base * 0.025 ELSE 0 END END) / p AS error FROM b),
g AS (
  SELECT storage_type, start, penalty, count(*) AS loans, avg(error) FILTER (contract_id % 5 <> 0) AS fit_error,
    avg(error) FILTER (contract_id % 5 = 0) AS test_error FROM e GROUP BY ALL)
SELECT *, coalesce(fit_error <= min(fit_error) OVER (PARTITION BY storage_type) + 1e-9, false) AS best FROM g
