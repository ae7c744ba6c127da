WITH runs AS (
    SELECT DISTINCT object_type, CAST(date_trunc('month', UTC_TIME(landed_at)) AS DATE) AS run_month
    FROM landed_pages
),
finished AS (
    SELECT object_type, account_id, extract_id, max(landed_at) AS completed_at
    FROM reached_pages
    GROUP BY ALL
    HAVING bool_or(next_cursor IS NULL)
),
chosen AS (
    SELECT object_type, run_month, account_id, max(extract_id) AS extract_id
    FROM runs JOIN finished USING (object_type)
    WHERE completed_at < run_month + INTERVAL 1 MONTH
    GROUP BY ALL
),
exported AS (
    SELECT object_type, run_month AS written_in, account_id, count(*) AS record_count,
           count(DISTINCT nullif(id, '')) AS distinct_ids, max(updated_at) AS newest_version
    FROM chosen JOIN reached_records USING (object_type, account_id, extract_id)
    WHERE archived IS NOT TRUE
    GROUP BY ALL
)
SELECT object_type, run_month, account_id, record_count, distinct_ids, newest_version
FROM runs JOIN exported USING (object_type)
WHERE written_in <= run_month
QUALIFY written_in = max(written_in) OVER (PARTITION BY object_type, run_month)
