WITH histories AS (
    SELECT id, staged_no, unnest(map_entries(from_json(
               CASE WHEN json_valid(properties_with_history) THEN properties_with_history END,
               '"MAP(VARCHAR, STRUCT(value VARCHAR, timestamp VARCHAR, source_type VARCHAR)[])"'
           ))) AS property
    FROM deals_staging
    WHERE id IS NOT NULL
),
entries AS (
    SELECT id, staged_no, property.key AS property_name, unnest(property.value) AS entry,
           generate_subscripts(property.value, 1) AS place
    FROM histories
),
changes AS (
    SELECT DISTINCT ON (id, property_name, changed_at)
           id, property_name, TIME_TEXT(entry.timestamp) AS changed_at,
           entry.value AS new_value, entry.source_type AS source_type
    FROM entries
    WHERE changed_at IS NOT NULL
    ORDER BY staged_no DESC, place
)
SELECT *, lead(changed_at) OVER (PARTITION BY id, property_name ORDER BY changed_at) AS replaced_at
FROM changes
