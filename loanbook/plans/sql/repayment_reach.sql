-- Distinct loans with an extension payment (any load) and distinct contracts.
SELECT (SELECT count(DISTINCT deposit_id) FROM raw_operations WHERE op_vid = 0) AS repaid_loans,
       (SELECT count(DISTINCT contract_id) FROM raw_contracts) AS total_loans
