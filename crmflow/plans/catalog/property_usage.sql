WITH used AS (
    SELECT account_id, object_type, property.key AS property_name,
           count(*) FILTER (trim(property.value, ' ') != '') AS filled_values
    FROM (SELECT *, unnest(map_entries(properties)) AS property FROM current_records)
    GROUP BY ALL
),
defined AS (
    SELECT DISTINCT account_id, object_type, name AS property_name, true AS has_definition
    FROM definitions
    WHERE is_latest AND object_type IN ('contacts', 'deals') AND name IS NOT NULL
),
sizes AS (SELECT account_id, object_type, count(*) AS records FROM current_records GROUP BY ALL)
SELECT account_id, object_type, property_name, has_definition IS NOT NULL AS is_defined,
       coalesce(records, 0) AS record_count, coalesce(filled_values, 0) AS filled,
       filled / records AS fill_rate
FROM used
FULL JOIN defined USING (account_id, object_type, property_name)
LEFT JOIN sizes USING (account_id, object_type)
