SELECT account_id, archived, archived_at, created_at, nullif(id, '') AS id,
       nullif(object_write_trace_id, '') AS object_write_trace_id, updated_at,
       nullif(properties['amount'], '') AS amount,
       nullif(properties['closedate'], '') AS closedate,
       nullif(properties['createdate'], '') AS createdate,
       nullif(properties['days_to_close'], '') AS days_to_close,
       nullif(properties['dealname'], '') AS dealname,
       nullif(properties['dealstage'], '') AS dealstage,
       nullif(properties['dealtype'], '') AS dealtype,
       nullif(properties['description'], '') AS description,
       nullif(properties['hs_lastmodifieddate'], '') AS hs_lastmodifieddate,
       nullif(properties['hs_object_id'], '') AS hs_object_id,
       nullif(properties['pipeline'], '') AS pipeline
FROM listed_deals
WHERE is_current
