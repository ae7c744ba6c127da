SELECT object_type, account_id, extract_id, page_no, pos, id, archived, created_at, updated_at,
       CAST(cardinality(properties) AS INTEGER) AS property_count
FROM page_records
