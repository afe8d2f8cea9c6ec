-- Current dictionary fields 10, 12, 15 and 22.
SELECT id, id_obj_table, name, field_type FROM (SELECT * FROM raw_dir_custom_fields QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1) WHERE id IN (10, 12, 15, 22)
