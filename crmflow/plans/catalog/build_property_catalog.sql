SELECT account_id, object_type,
       nullif(referenced_object_type, '') AS referenced_object_type,
       nullif(name, '') AS property_name,
       nullif(label, '') AS label,
       nullif(type, '') AS type,
       display_order,
       nullif(field_type, '') AS field_type,
       nullif(group_name, '') AS group_name,
       nullif(description, '') AS description,
       hidden,
       form_field,
       calculated,
       nullif(calculation_formula, '') AS calculation_formula,
       has_unique_value,
       TIME_TEXT(created_at) AS created_at,
       nullif(created_user_id, '') AS created_user_id,
       TIME_TEXT(updated_at) AS updated_at,
       nullif(updated_user_id, '') AS updated_user_id,
       external_options,
       vendor_defined,
       archived,
       TIME_TEXT(archived_at) AS archived_at,
       show_currency_symbol,
       created_at IS NOT NULL AS is_custom,
       CASE WHEN object_type NOT IN ('contacts', 'deals') THEN nullif(schema_name, '') END
           AS custom_object_name
FROM named_definitions
WHERE object_type IN ('contacts', 'deals') OR schema_name IS NOT NULL
