SELECT o.schema_name, o.object_name AS table_name,
       CASE WHEN o.kind_code IN ('r', 'p') THEN 'BASE TABLE' WHEN o.kind_code = 'v' THEN 'VIEW' ELSE 'FOREIGN TABLE' END
         AS table_type
FROM catalog_objects o
WHERE o.kind_code IN ('r', 'p', 'v', 'f') AND o.schema_name IN (SELECT schema_name FROM catalog_schemas)
