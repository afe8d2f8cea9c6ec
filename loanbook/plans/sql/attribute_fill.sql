-- Value rows and non-blank values per listed field.
WITH v AS (SELECT * FROM raw_custom_fields_values QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1), f(id_field) AS (VALUES (10::BIGINT), (12), (15), (22))
SELECT f.id_field, count(v.id) AS value_rows, count(v.id) FILTER (WHERE regexp_replace(field_value, '^[\s\x{00A0}\x{FEFF}\x{2000}-\x{200B}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{FEFF}\x{2000}-\x{200B}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS non_blank
FROM f LEFT JOIN v ON v.id_field = f.id_field GROUP BY 1
