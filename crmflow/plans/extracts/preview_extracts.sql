SELECT object_type, account_id, extract_id,
       CAST(row_number() OVER (one_extract ORDER BY page_no, pos) AS INTEGER) AS row_no,
       id, updated_at,
       count(*) OVER one_extract AS record_count
FROM reached_records
WHERE archived IS NOT TRUE
WINDOW one_extract AS (PARTITION BY object_type, account_id, extract_id)
QUALIFY row_no <= 5
