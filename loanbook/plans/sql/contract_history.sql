WITH loads AS (
  SELECT contract_id, loaded_at, any_value(contract_state) AS s, any_value(plan_close_date) AS p, any_value(contract_close) AS c
  FROM raw_contracts GROUP BY contract_id, loaded_at),
marked AS (
  SELECT *, CASE WHEN lag(loaded_at) OVER w IS NULL OR s IS DISTINCT FROM lag(s) OVER w OR p IS DISTINCT FROM lag(p) OVER w
    OR c IS DISTINCT FROM lag(c) OVER w THEN 1 ELSE 0 END AS starts
  FROM loads WINDOW w AS (PARTITION BY contract_id ORDER BY loaded_at)),
firsts AS (SELECT contract_id, loaded_at AS valid_from, s, p, c FROM marked WHERE starts = 1),
spans AS (
  SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to
  FROM firsts WINDOW w AS (PARTITION BY contract_id ORDER BY valid_from))
SELECT contract_id, version, s AS contract_state, p AS plan_close_date, c AS contract_close, valid_from, valid_to,
  (SELECT count(*) FROM loads l WHERE l.contract_id = spans.contract_id AND l.loaded_at >= valid_from
     AND (valid_to IS NULL OR l.loaded_at < valid_to)) AS loads
FROM spans
