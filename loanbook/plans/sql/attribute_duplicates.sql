-- Non-blank VIN values against distinct items.
WITH v AS (SELECT * FROM raw_custom_fields_values QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1)
SELECT count(*) AS non_blank_rows, count(DISTINCT id_obj) AS distinct_items FROM v WHERE id_field = 12 AND regexp_replace(field_value, '^[\s\x{00A0}\x{FEFF}\x{2000}-\x{200B}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{FEFF}\x{2000}-\x{200B}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
