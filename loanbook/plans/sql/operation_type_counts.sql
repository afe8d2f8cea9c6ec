-- Current operations per kind.
SELECT op_vid, count(*) AS operations FROM
  (SELECT * FROM raw_operations QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY loaded_at DESC) = 1)
GROUP BY op_vid
