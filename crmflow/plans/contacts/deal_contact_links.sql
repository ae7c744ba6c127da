WITH links AS (
    SELECT deal_id, link->>'id' AS contact_id, link->>'type' AS link_type
    FROM (
        SELECT id AS deal_id, unnest(entries) AS link
        FROM (
            SELECT id, json_extract(
                       CASE WHEN json_valid(associations) THEN associations END,
                       '$.contacts.results[*]'
                   ) AS entries
            FROM current_deals
        )
    )
)
SELECT deal_id, contact_id, list_sort(list_distinct(list(link_type))) AS link_types,
       CASE WHEN contact.id IS NULL THEN 'unknown'
            WHEN contact.archived THEN 'archived' ELSE 'active' END AS contact_status,
       contact.properties['email'] AS email
FROM links
LEFT JOIN latest_deliveries contact ON contact.id = contact_id AND object_type = 'contacts'
WHERE contact_id IS NOT NULL
GROUP BY ALL
