WITH versions AS (
    SELECT DISTINCT ON (id, updated_at) id, updated_at, coalesce(properties, MAP {}) AS new_values
    FROM deliveries
    WHERE object_type = 'contacts' AND id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY delivery_no DESC
),
pairs AS (
    SELECT *, lag(new_values) OVER (PARTITION BY id ORDER BY updated_at) AS old_values
    FROM versions
    QUALIFY old_values IS NOT NULL
)
SELECT id, updated_at, property_name,
       old_values[property_name] AS old_value, new_values[property_name] AS new_value
FROM (
    SELECT *, unnest(list_distinct(map_keys(old_values) || map_keys(new_values))) AS property_name
    FROM pairs
)
WHERE property_name != 'lastmodifieddate' AND old_value IS DISTINCT FROM new_value
