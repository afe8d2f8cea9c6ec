-- Items and items without a usable VIN.
WITH v AS (SELECT * FROM raw_custom_fields_values QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1), items AS (SELECT DISTINCT id FROM raw_subjects)
SELECT count(*) AS total_items,
       count(*) FILTER (WHERE id NOT IN (SELECT id_obj FROM v WHERE id_field IN (12, 22) AND regexp_replace(field_value, '^[\s\x{00A0}\x{FEFF}\x{2000}-\x{200B}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{FEFF}\x{2000}-\x{200B}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND id_obj IS NOT NULL)) AS items_without_vin
FROM items
