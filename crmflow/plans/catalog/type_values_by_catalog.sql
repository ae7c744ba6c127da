WITH filled AS (
    SELECT account_id, id, unnest(map_keys(properties)) AS name,
           unnest(map_values(properties)) AS raw_value
    FROM current_records
    WHERE object_type = 'deals'
),
declared AS (
    SELECT account_id, name, type, [choice.value FOR choice IN options] AS choices
    FROM definitions
    WHERE is_latest AND is_last_of_name AND object_type = 'deals'
)
SELECT id, name AS property_name, raw_value, type AS declared_type,
       CASE WHEN type = 'number' THEN NUMBER_TEXT(raw_value) END AS number_value,
       CASE WHEN type IN ('date', 'datetime') THEN TIME_TEXT(raw_value) END AS time_value,
       CASE WHEN type = 'bool' AND raw_value IN ('true', 'false') THEN raw_value = 'true' END
           AS bool_value,
       CASE WHEN type = 'number' THEN number_value IS NOT NULL
            WHEN type IN ('date', 'datetime') THEN time_value IS NOT NULL
            WHEN type = 'bool' THEN bool_value IS NOT NULL
            WHEN type = 'enumeration' AND len(choices) > 0 THEN list_contains(choices, raw_value)
            WHEN type IS NOT NULL THEN true END AS valid
FROM filled LEFT JOIN declared USING (account_id, name)
WHERE raw_value != ''
