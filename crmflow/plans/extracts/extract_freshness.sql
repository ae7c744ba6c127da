WITH newest AS (
    SELECT object_type, account_id, extract_id AS current_extract_id, max(landed_at) AS completed_at
    FROM reached_pages JOIN extracts USING (object_type, account_id, extract_id)
    WHERE is_current
    GROUP BY ALL
)
SELECT object_type, account_id, current_extract_id, completed_at,
       count(*) FILTER (current_extract_id IS NULL OR extract_id > current_extract_id)
           AS failed_since,
       CAST(date_diff('day', completed_at, (SELECT max(UTC_TIME(landed_at)) FROM landed_pages))
            AS INTEGER) AS age_days
FROM extracts LEFT JOIN newest USING (object_type, account_id)
GROUP BY object_type, account_id, current_extract_id, completed_at
