SELECT staged_no, id, updated_at, dealname, amount, pipeline,
       count(*) OVER version AS times_staged,
       min(loaded_at) OVER version AS first_loaded_at,
       count(DISTINCT (dealname, amount, pipeline)) OVER version AS variants
FROM staged_rows
WHERE id IS NOT NULL
WINDOW version AS (PARTITION BY id, updated_at)
QUALIFY staged_no = max(staged_no) OVER version
