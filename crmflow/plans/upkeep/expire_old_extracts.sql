WITH landed AS (
    SELECT object_type, account_id, extract_id, max(UTC_TIME(landed_at)) AS last_landed_at,
           count(*) AS landed_rows, count(DISTINCT page_no) AS pages
    FROM (
        SELECT 'contacts' AS object_type, * FROM contact_pages
        UNION ALL
        SELECT 'deals' AS object_type, * FROM deal_pages
    )
    GROUP BY ALL
),
judged AS (
    SELECT *,
           CASE WHEN is_current THEN 'current'
                WHEN NOT bool_or(complete) OVER from_newest THEN 'pending'
                WHEN last_landed_at >= max(last_landed_at) OVER kind - INTERVAL 30 DAYS
                    THEN 'recent'
                ELSE 'expired' END AS status
    FROM landed JOIN extracts USING (object_type, account_id, extract_id)
    WINDOW kind AS (PARTITION BY object_type),
           from_newest AS (PARTITION BY object_type, account_id ORDER BY extract_id DESC)
)
SELECT object_type, account_id, extract_id, status, last_landed_at, landed_rows,
       if(status = 'expired', 0, pages) AS kept_pages
FROM judged
