WITH winners AS (
    SELECT DISTINCT ON (id) id, dealname, amount, pipeline, updated_at
    FROM deal_deliveries
    WHERE id IS NOT NULL AND archived IS NOT TRUE
    ORDER BY updated_at DESC NULLS LAST, delivery_no DESC
)
SELECT offered.id,
       CASE WHEN held.id IS NULL THEN 'insert'
            WHEN held.updated_at IS NULL OR offered.updated_at IS NULL THEN 'blocked'
            WHEN offered.updated_at > held.updated_at THEN 'update'
            WHEN offered.updated_at = held.updated_at THEN 'same' ELSE 'older' END AS action,
       offered.dealname, offered.amount, offered.pipeline, offered.updated_at,
       held.dealname AS old_dealname, held.amount AS old_amount, held.pipeline AS old_pipeline,
       held.updated_at AS old_updated_at
FROM winners offered LEFT JOIN final_rows held ON held.id = offered.id
