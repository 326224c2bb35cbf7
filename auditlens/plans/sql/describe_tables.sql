SELECT c.schema_name, c.table_name, c.column_name, c.ordinal,
       CASE WHEN c.max_length IS NOT NULL THEN c.data_type || '(' || c.max_length || ')' ELSE c.data_type END
         AS data_type_text
FROM catalog_columns c
WHERE (c.schema_name, c.table_name) IN (
    SELECT (schema_name, object_name) FROM catalog_objects WHERE kind_code IN ('r', 'p', 'v', 'm'))
ORDER BY 1, 2, 4
