SELECT id, staged.dealname, staged.amount, staged.pipeline, staged.updated_at
FROM current_deals staged JOIN final_rows held USING (id)
WHERE staged.updated_at > held.updated_at
