SELECT DISTINCT ON (id) id, account_id,
       properties['firstname'] AS firstname,
       properties['lastname'] AS lastname,
       properties['email'] AS email,
       properties['phone'] AS phone,
       properties['company'] AS company,
       properties['hs_marketable_status'] AS hs_marketable_status,
       updated_at
FROM (
    FROM listed_contacts
    UNION ALL BY NAME
    FROM deliveries WHERE object_type = 'contacts' AND archived IS NOT TRUE
)
WHERE id IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, delivery_no DESC NULLS LAST, arrival DESC
