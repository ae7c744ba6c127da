WITH counted AS (
    SELECT account_id, object_type, name, count(*) AS filled,
           count(*) FILTER (text IN ('true', 'false')) AS flags,
           count(NUMBER_TEXT(text)) AS numbers,
           count(TIME_TEXT(text)) AS times
    FROM (
        SELECT account_id, object_type, unnest(map_keys(properties)) AS name,
               unnest(map_values(properties)) AS text
        FROM current_records
    )
    ANTI JOIN (FROM definitions WHERE is_latest) USING (account_id, object_type, name)
    WHERE trim(text, ' ') != ''
    GROUP BY ALL
)
SELECT account_id, object_type, name AS property_name, filled,
       CASE WHEN flags >= 0.95 * filled THEN 'bool'
            WHEN numbers >= 0.95 * filled THEN 'number'
            WHEN times >= 0.95 * filled THEN 'datetime' ELSE 'string' END AS suggested_type,
       CASE WHEN suggested_type = 'string' THEN 0 ELSE filled - greatest(flags, numbers, times) END
           AS misfits
FROM counted
