SELECT account_id, CAST(updated_at AS DATE) AS edit_day,
       count(DISTINCT (id, updated_at)) AS edits,
       count(DISTINCT id) AS edited_deals,
       count(DISTINCT id) FILTER (archived) AS archived_deals
FROM deal_deliveries
WHERE id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
