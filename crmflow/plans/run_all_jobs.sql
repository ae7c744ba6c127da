WITH counted AS (
    SELECT account_id, 'exported_contacts' AS what FROM listed_contacts WHERE is_current
    UNION ALL SELECT account_id, 'exported_deals' FROM listed_deals WHERE is_current
    UNION ALL SELECT account_id, 'staged_deals' FROM listed_deals
    UNION ALL SELECT account_id, 'catalog_rows' FROM named_definitions
              WHERE object_type IN ('contacts', 'deals') OR schema_name IS NOT NULL
    UNION ALL SELECT account_id, CASE WHEN NOT complete THEN 'broken_extracts' END FROM extracts
    UNION ALL SELECT account_id, NULL FROM property_responses
)
SELECT account_id,
       count(*) FILTER (what = 'exported_contacts') AS exported_contacts,
       count(*) FILTER (what = 'exported_deals') AS exported_deals,
       count(*) FILTER (what = 'staged_deals') AS staged_deals,
       count(*) FILTER (what = 'catalog_rows') AS catalog_rows,
       count(*) FILTER (what = 'broken_extracts') AS broken_extracts
FROM counted
GROUP BY account_id
