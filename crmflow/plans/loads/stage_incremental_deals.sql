WITH newest AS (
    SELECT account_id, extract_id, max(updated_at) AS version
    FROM listed_deals
    WHERE complete
    GROUP BY ALL
),
marks AS (
    SELECT later.account_id, later.extract_id, max(earlier.version) AS mark
    FROM newest later
    LEFT JOIN newest earlier
        ON earlier.account_id = later.account_id AND earlier.extract_id < later.extract_id
    GROUP BY ALL
)
SELECT account_id, extract_id, page_no, pos, id, updated_at, mark
FROM listed_deals JOIN marks USING (account_id, extract_id)
WHERE updated_at > mark OR updated_at IS NULL OR mark IS NULL
