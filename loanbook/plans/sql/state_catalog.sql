-- Current states in display order.
SELECT state_id, code, sort_order FROM (SELECT * FROM raw_contract_states QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY loaded_at DESC) = 1) ORDER BY sort_order, state_id
