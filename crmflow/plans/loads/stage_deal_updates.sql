SELECT delivery_no, archived, archived_at, associations, created_at, id, object_write_trace_id,
       CAST(to_json(properties) AS VARCHAR) AS properties, properties_with_history, updated_at,
       amount,
       properties['closedate'] AS closedate,
       TIME_TEXT(properties['createdate']) AS createdate,
       properties['days_to_close'] AS days_to_close,
       dealname,
       dealstage,
       properties['dealtype'] AS dealtype,
       properties['description'] AS description,
       properties['hs_lastmodifieddate'] AS hs_lastmodifieddate,
       properties['hs_object_id'] AS hs_object_id,
       pipeline
FROM deal_deliveries
WHERE archived IS NOT TRUE
