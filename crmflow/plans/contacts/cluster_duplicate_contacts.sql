WITH RECURSIVE handles AS (
    SELECT account_id, id,
           unnest([address, CASE WHEN length(digits) >= 7 THEN digits END]) AS handle
    FROM (
        SELECT *, regexp_replace(properties['phone'], '[^0-9]', '', 'g') AS digits
        FROM current_contacts
    )
),
spokes AS (
    SELECT id, min(id) OVER (PARTITION BY account_id, handle) AS hub
    FROM handles
    WHERE handle IS NOT NULL
),
links (id, neighbour) AS (SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes),
-- Every id spreads along the links to the ids that are greater than it.
spread (id, origin) AS (
    SELECT id, id FROM current_contacts
    UNION
    SELECT neighbour, origin FROM spread JOIN links USING (id) WHERE origin < neighbour
)
SELECT id, account_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM spread JOIN current_contacts USING (id)
GROUP BY id, account_id
