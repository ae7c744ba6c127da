SELECT account_id, extract_id, count(*) AS page_count,
       CAST(sum(len([r FOR r IN results IF (r->>'archived') IS DISTINCT FROM 'true'])) AS BIGINT)
           AS active_records,
       max(landed_at) AS completed_at
FROM reached_pages
WHERE object_type = 'contacts'
GROUP BY account_id, extract_id
HAVING bool_or(next_cursor IS NULL)
