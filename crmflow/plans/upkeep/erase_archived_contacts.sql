WITH erased AS (
    SELECT id, id AS removed FROM latest_deliveries WHERE object_type = 'contacts' AND archived
),
items AS (
    SELECT 'contact_updates' AS source_table, object_type, account_id, id, true AS is_record,
           false AS cleared
    FROM deliveries
    UNION ALL
    SELECT 'contact_pages', object_type, account_id, id, true, false FROM page_records
    UNION ALL
    SELECT 'contact_pages', object_type, account_id, NULL, false,
           body IS NOT NULL AND results IS NULL
    FROM landed_pages LEFT JOIN readable_pages USING (object_type, account_id, extract_id, page_no)
)
SELECT source_table, account_id,
       count(*) FILTER (is_record AND removed IS NULL) AS records_kept,
       count(removed) AS records_removed,
       count(DISTINCT removed) AS contacts_removed,
       count(*) FILTER (cleared) AS bodies_cleared
FROM items LEFT JOIN erased USING (id)
WHERE object_type = 'contacts'
GROUP BY ALL
