-- Each offer with its first acknowledged decision (earliest timestamp, then smallest event id).
WITH d AS (
  SELECT DISTINCT event_id, timestamp, json_extract_string(payload, '$.offer_id') AS offer_id,
         json_extract_string(payload, '$.decision') AS decision, json_extract_string(payload, '$.by') AS decided_by
  FROM loan_events
  WHERE event_type = 'DECISION_MADE' AND lower(CAST(json_extract(payload, '$.acknowledged') AS VARCHAR)) = 'true'),
f AS (SELECT * FROM d WHERE offer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY timestamp, event_id) = 1)
SELECT o.offer_id, o.contract_id, o.offer_date, o.offer_amount, f.decision, f.decided_by, f.timestamp AS decided_at
FROM offers o LEFT JOIN f ON f.offer_id = o.offer_id
