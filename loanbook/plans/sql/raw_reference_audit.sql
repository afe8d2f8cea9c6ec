WITH f AS (SELECT id, arg_max(struct_pack(t := id_obj_table), loaded_at).t AS t FROM raw_dir_custom_fields GROUP BY id),
r AS (
SELECT 'raw_contracts.id_prev_contract' AS relation, contract_id AS k, id_prev_contract AS v, loaded_at FROM raw_contracts
  UNION ALL SELECT 'raw_contracts.contract_state' AS relation, contract_id AS k, contract_state AS v, loaded_at FROM raw_contracts
  UNION ALL SELECT 'raw_contracts_terms.contract_id' AS relation, id_term AS k, contract_id AS v, loaded_at FROM raw_contracts_terms
  UNION ALL SELECT 'raw_contracts_terms.id_op' AS relation, id_term AS k, id_op AS v, loaded_at FROM raw_contracts_terms
  UNION ALL SELECT 'raw_subjects.id_contract' AS relation, id AS k, id_contract AS v, loaded_at FROM raw_subjects
  UNION ALL SELECT 'raw_operations.deposit_id' AS relation, op_id AS k, deposit_id AS v, loaded_at FROM raw_operations
  UNION ALL SELECT 'raw_custom_fields_values.id_field' AS relation, id AS k, id_field AS v, loaded_at FROM raw_custom_fields_values
  UNION ALL SELECT 'raw_custom_fields_values.id_obj' AS relation, id AS k, id_obj AS v, loaded_at FROM raw_custom_fields_values WHERE id_field IN (SELECT id FROM f WHERE t = 9)),
x AS (
  SELECT 'raw_contracts.id_prev_contract' AS relation, contract_id AS v, min(loaded_at)::TIMESTAMP::DATE AS landed FROM raw_contracts GROUP BY contract_id
  UNION ALL SELECT 'raw_contracts.contract_state' AS relation, state_id AS v, min(loaded_at)::TIMESTAMP::DATE AS landed FROM raw_contract_states GROUP BY state_id
  UNION ALL SELECT 'raw_contracts_terms.contract_id' AS relation, contract_id AS v, min(loaded_at)::TIMESTAMP::DATE AS landed FROM raw_contracts GROUP BY contract_id
  UNION ALL SELECT 'raw_contracts_terms.id_op' AS relation, op_id AS v, min(loaded_at)::TIMESTAMP::DATE AS landed FROM raw_operations GROUP BY op_id
  UNION ALL SELECT 'raw_subjects.id_contract' AS relation, contract_id AS v, min(loaded_at)::TIMESTAMP::DATE AS landed FROM raw_contracts GROUP BY contract_id
  UNION ALL SELECT 'raw_operations.deposit_id' AS relation, contract_id AS v, min(loaded_at)::TIMESTAMP::DATE AS landed FROM raw_contracts GROUP BY contract_id
  UNION ALL SELECT 'raw_custom_fields_values.id_field' AS relation, id AS v, min(loaded_at)::TIMESTAMP::DATE AS landed FROM raw_dir_custom_fields GROUP BY id
  UNION ALL SELECT 'raw_custom_fields_values.id_obj' AS relation, id AS v, min(loaded_at)::TIMESTAMP::DATE AS landed FROM raw_subjects GROUP BY id),
d AS (SELECT relation, k, v, min(loaded_at)::TIMESTAMP::DATE AS day FROM r WHERE v IS NOT NULL GROUP BY relation, k, v)
SELECT d.relation, day, count(*) AS total, count(*) FILTER (landed <= day) AS resolved, count(*) FILTER (landed > day) AS late,
  count(*) FILTER (landed IS NULL) AS missing
FROM d LEFT JOIN x ON d.relation = x.relation AND d.v = x.v GROUP BY ALL
