WITH o AS (SELECT DISTINCT ON (op_id) * FROM raw_operations ORDER BY op_id, loaded_at DESC)
SELECT date_trunc('month', op_date)::DATE AS month, op_vid, count(*) AS operations, count(DISTINCT deposit_id) AS loans,
  (sum(coalesce(op_sum, 0)) / 100)::DECIMAL(18, 2) AS principal,
  (sum(coalesce(op_perc_sum_main, 0) + coalesce(op_perc_sum_add, 0)) / 100)::DECIMAL(18, 2) AS interest,
  (sum(coalesce(op_storage_sum, 0)) / 100)::DECIMAL(18, 2) AS storage,
  (sum(coalesce(op_penalty_sum, 0)) / 100)::DECIMAL(18, 2) AS penalty
FROM o GROUP BY ALL
