SELECT account_id, extract_id, page_no, pos, id, dealname, amount, updated_at,
       NOT EXISTS (
           SELECT 1 FROM reached_records known
           WHERE known.object_type = 'deals' AND known.complete
             AND known.account_id = recovered.account_id
             AND known.id = recovered.id AND known.updated_at = recovered.updated_at
       ) AS only_here
FROM listed_deals recovered
WHERE NOT complete
