WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY updated_at DESC NULLS LAST, delivery_no DESC) AS place,
           map_from_entries([e FOR e IN map_entries(properties) IF trim(e.value, ' ') != ''])
               AS filled
    FROM current_contacts
    WHERE address IS NOT NULL
)
SELECT account_id, address AS email, count(*) AS contact_count, arg_min(id, place) AS surviving_id,
       arg_min(filled['firstname'], place) AS firstname,
       arg_min(filled['lastname'], place) AS lastname,
       arg_min(filled['phone'], place) AS phone,
       arg_min(filled['company'], place) AS company,
       arg_min(filled['hs_marketable_status'], place) AS hs_marketable_status
FROM ranked
GROUP BY account_id, address
