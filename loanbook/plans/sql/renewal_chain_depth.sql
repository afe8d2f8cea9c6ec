-- Longest walk capped at ten loans.
WITH RECURSIVE cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), walk(start, node, depth) AS (
  SELECT contract_id, contract_id, 1 FROM cur
  UNION ALL
  SELECT w.start, p.contract_id, w.depth + 1 FROM walk w JOIN cur n ON n.contract_id = w.node JOIN cur p ON p.contract_id = n.id_prev_contract
  WHERE w.depth < 10),
ends AS (SELECT start, arg_max(node, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY start)
SELECT max(depth)::BIGINT AS max_chain FROM ends
