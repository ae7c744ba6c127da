WITH paged AS (
    SELECT * FROM reached_records WHERE object_type = 'deals'
),
latest AS (
    SELECT DISTINCT ON (id) id, archived IS TRUE AS archived
    FROM (
        SELECT id, updated_at, archived FROM paged
        UNION ALL
        SELECT id, updated_at, archived FROM deal_deliveries
    )
    ORDER BY updated_at DESC NULLS LAST, archived IS TRUE DESC
),
listed AS (
    SELECT id, max(extract_id) AS last_listed, bool_or(extract_id = newest) AS still_listed
    FROM (
        SELECT *, max(extract_id) OVER (PARTITION BY account_id) AS newest FROM paged WHERE complete
    )
    GROUP BY id
)
SELECT final_rows.*,
       CASE WHEN archived THEN 'archived' WHEN NOT still_listed THEN 'vanished'
            WHEN NOT archived THEN 'live' ELSE 'unseen' END AS state,
       last_listed
FROM final_rows LEFT JOIN latest USING (id) LEFT JOIN listed USING (id)
