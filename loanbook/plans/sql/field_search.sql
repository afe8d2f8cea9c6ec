-- Dictionary fields matching the preset name fragments.
WITH f AS (SELECT * FROM raw_dir_custom_fields QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1)
SELECT 'vin' AS preset, id, id_obj_table, name FROM f WHERE name LIKE '%VIN%' OR name LIKE '%AUTO%'
UNION ALL
SELECT 'sale', id, id_obj_table, name FROM f WHERE name LIKE '%SALE%' OR name LIKE '%PRICE%' OR name LIKE '%REALIZ%' OR name LIKE '%SOLD%'
UNION ALL
SELECT * FROM (SELECT 'vehicle', id, id_obj_table, name FROM f WHERE name LIKE '%MARK%' OR name LIKE '%BRAND%' OR name LIKE '%MODEL%'
  OR name LIKE '%YEAR%' OR name LIKE '%GOD%' OR name LIKE '%NUM%' OR name LIKE '%GOSNOM%' OR name LIKE '%REG%' OR name LIKE '%PLATE%'
  ORDER BY id LIMIT 200)
