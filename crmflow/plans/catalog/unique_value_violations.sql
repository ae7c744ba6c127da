SELECT account_id, object_type, name AS property_name, properties[name] AS shared_value,
       count(*) AS record_count, min(id) AS first_id, max(id) AS last_id
FROM current_records
JOIN (
    SELECT DISTINCT account_id, object_type, name
    FROM definitions
    WHERE is_latest AND has_unique_value
) USING (account_id, object_type)
WHERE shared_value != ''
GROUP BY ALL
HAVING record_count > 1
