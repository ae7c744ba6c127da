WITH winners AS (
    SELECT DISTINCT ON (id) id, dealname, amount, pipeline, updated_at
    FROM staged_rows
    WHERE id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, staged_no DESC
),
merged AS (
    SELECT unnest(CASE WHEN held.id IS NULL OR offered.updated_at > held.updated_at
                       THEN offered ELSE held END)
    FROM final_rows held FULL JOIN winners offered ON offered.id = held.id
)
SELECT * FROM merged
