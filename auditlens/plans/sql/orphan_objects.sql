SELECT owner_name, object_name, schema_name, CASE kind_code WHEN 'r' THEN 'Table' WHEN 'i' THEN 'Index' WHEN 'S' THEN 'Sequence' WHEN 'v' THEN 'View'
            WHEN 'm' THEN 'Materialized View' WHEN 'c' THEN 'Type' WHEN 't' THEN 'TOAST' WHEN 'f' THEN 'Foreign Table'
            WHEN 'function' THEN 'Function' END AS kind FROM catalog_objects
WHERE owner_name IN ('grp_instructor', 'grp_dbmanager')
