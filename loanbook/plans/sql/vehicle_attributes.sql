-- Model text, VIN and plate per current item: the non-blank current value with the greatest id.
WITH items AS (SELECT * FROM raw_subjects QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
v AS (SELECT * FROM raw_custom_fields_values QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
nb AS (SELECT * FROM v WHERE id_field IN (10, 12, 15)
  AND regexp_replace(field_value, '^[\s\x{00A0}\x{FEFF}\x{2000}-\x{200B}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{FEFF}\x{2000}-\x{200B}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''),
p AS (SELECT id_obj, arg_max(field_value, id) FILTER (WHERE id_field = 10) AS model_text,
  arg_max(field_value, id) FILTER (WHERE id_field = 12) AS vin, arg_max(field_value, id) FILTER (WHERE id_field = 15) AS plate
  FROM nb GROUP BY id_obj)
SELECT items.id AS subject_id, items.id_contract AS contract_id, p.model_text, p.vin, p.plate, CAST(NULL AS BIGINT) AS vehicle_year
FROM items LEFT JOIN p ON p.id_obj = items.id
