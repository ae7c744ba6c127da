SELECT account_id, archived, archived_at, created_at, nullif(id, '') AS id,
       nullif(object_write_trace_id, '') AS object_write_trace_id, updated_at,
       nullif(properties['firstname'], '') AS firstname,
       nullif(properties['lastname'], '') AS lastname,
       nullif(properties['email'], '') AS email,
       nullif(properties['phone'], '') AS phone,
       nullif(properties['company'], '') AS company,
       nullif(properties['hs_marketable_status'], '') AS hs_marketable_status
FROM listed_contacts
WHERE is_current
