WITH c AS (SELECT DISTINCT ON (contract_id) * FROM raw_contracts ORDER BY contract_id, loaded_at DESC),
l AS (
  SELECT date_trunc('month', contract_date)::DATE AS vintage, deposit_sum, contract_state, contract_close,
    contract_id IN (SELECT id_prev_contract FROM c WHERE id_prev_contract IS NOT NULL) AS renewed,
    contract_state IN (1, 2) AND contract_close <= DATE '2027-01-01' AS ended
  FROM c WHERE contract_date <= DATE '2027-01-01'),
e AS (SELECT *, greatest(0, date_diff('month', vintage, contract_close)) AS ended_at FROM l),
v AS (SELECT DISTINCT vintage, unnest(range(0, date_diff('month', vintage, DATE '2027-01-01') + 1)) AS age FROM l)
SELECT v.vintage, v.age, count(*) AS loans, (sum(coalesce(deposit_sum, 0)) / 100)::DECIMAL(18, 2) AS lent,
  count(*) FILTER (ended AND ended_at <= age AND contract_state = 1 AND NOT renewed) AS redeemed,
  count(*) FILTER (ended AND ended_at <= age AND contract_state = 1 AND renewed) AS renewed,
  count(*) FILTER (ended AND ended_at <= age AND contract_state = 2) AS sold
FROM v JOIN e ON v.vintage = e.vintage GROUP BY ALL
