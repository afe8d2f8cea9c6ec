-- Open loans without a due date, and with a term of zero or fewer days.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), st AS (SELECT * FROM raw_contract_states QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY loaded_at DESC) = 1), op AS (SELECT c.* FROM cur c JOIN st ON c.contract_state = st.state_id AND st.code = 'OPEN')
SELECT count(*) FILTER (WHERE plan_close_date IS NULL) AS null_due,
       count(*) FILTER (WHERE plan_close_date - contract_date <= 0) AS nonpositive_term FROM op
