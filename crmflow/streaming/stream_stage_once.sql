SELECT DISTINCT ON (id, updated_at) id, updated_at, delivery_no, dealname, amount, pipeline
FROM deal_deliveries
WHERE id IS NOT NULL AND updated_at IS NOT NULL AND archived IS NOT TRUE
ORDER BY delivery_no
