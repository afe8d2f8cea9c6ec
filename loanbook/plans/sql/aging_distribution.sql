-- Open loans with a due date per days-past-due bucket as of 2027-01-01.
WITH cur AS (SELECT * FROM raw_contracts QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY loaded_at DESC) = 1), st AS (SELECT * FROM raw_contract_states QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY loaded_at DESC) = 1), op AS (SELECT c.* FROM cur c JOIN st ON c.contract_state = st.state_id AND st.code = 'OPEN'), o AS (
  SELECT DATE '2027-01-01' - plan_close_date AS d FROM op WHERE plan_close_date IS NOT NULL)
SELECT CASE WHEN d <= -7 THEN '1_le_-7' WHEN d <= 1 THEN '2_-6..+1' WHEN d <= 15 THEN '3_+2..+15'
            WHEN d <= 31 THEN '4_+16..+31' ELSE '5_ge_+32' END AS bucket, count(*) AS loans
FROM o GROUP BY 1
