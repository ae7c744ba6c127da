SELECT object_type AS export_of, account_id, object_type, nullif(name, '') AS property_name,
       nullif(label, '') AS label, nullif(type, '') AS type, display_order,
       created_at IS NOT NULL AS is_custom,
       CASE WHEN NOT is_standard THEN nullif(schema_name, '') END AS custom_object_name
FROM (
    SELECT *, object_type IN ('contacts', 'deals', 'companies', 'tickets') AS is_standard
    FROM named_definitions
)
WHERE is_standard OR schema_name IS NOT NULL
