SELECT id, dealname, amount, pipeline, updated_at
FROM current_deals
WHERE id NOT IN (SELECT id FROM final_rows)
