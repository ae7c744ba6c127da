WITH paced AS (
    SELECT id, updated_at,
           updated_at > lag(updated_at) OVER (PARTITION BY id ORDER BY updated_at)
               + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT id, updated_at FROM deal_deliveries)
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY updated_at) AS burst
    FROM paced
)
SELECT id, min(updated_at) AS first_edit, max(updated_at) AS last_edit, count(*) AS edits
FROM numbered
GROUP BY id, burst
HAVING edits >= 3
