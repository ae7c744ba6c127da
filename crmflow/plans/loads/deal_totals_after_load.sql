WITH winners AS (
    SELECT DISTINCT ON (id) id, dealname, amount, pipeline, updated_at
    FROM listed_deals
    WHERE id IS NOT NULL AND is_current
    ORDER BY updated_at DESC NULLS LAST, arrival DESC
),
merged AS (
    SELECT unnest(CASE WHEN held.id IS NULL OR offered.updated_at > held.updated_at
                       THEN offered ELSE held END)
    FROM final_rows held FULL JOIN winners offered ON offered.id = held.id
)
SELECT pipeline, count(*) AS deals, count(amount) AS priced_deals, sum(amount) AS total_amount
FROM merged
GROUP BY pipeline
