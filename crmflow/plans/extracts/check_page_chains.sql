SELECT object_type, account_id, extract_id,
       count(*) AS landed_pages,
       count(*) - count(readable.results) AS unreadable_pages,
       count(reached.results) AS reached_pages,
       CAST(coalesce(sum(len(reached.results)), 0) AS BIGINT) AS reached_records,
       complete,
       CASE WHEN NOT complete THEN arg_max(reached.next_cursor, page_no) END AS resume_cursor
FROM landed_pages
JOIN extracts USING (object_type, account_id, extract_id)
LEFT JOIN readable_pages readable USING (object_type, account_id, extract_id, page_no)
LEFT JOIN reached_pages reached USING (object_type, account_id, extract_id, page_no)
GROUP BY object_type, account_id, extract_id, complete
