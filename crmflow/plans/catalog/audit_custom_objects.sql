SELECT account_id, object_type, name AS custom_object_name,
       CAST(coalesce(len(results), 0) AS INTEGER) AS definitions,
       CASE WHEN name IS NULL THEN 'no_schema'
            WHEN len(results) > 0 THEN 'cataloged' ELSE 'no_definitions' END AS status
FROM (
    FROM responses
    WHERE is_latest AND object_type NOT IN ('contacts', 'deals', 'companies', 'tickets')
)
FULL JOIN (SELECT account_id, object_type_id AS object_type, name FROM custom_schemas)
    USING (account_id, object_type)
