WITH links AS (
    SELECT deal_id, link->>'id' AS contact_id, place
    FROM (
        SELECT id AS deal_id, unnest(entries) AS link, generate_subscripts(entries, 1) AS place
        FROM (
            SELECT id, json_extract(
                       CASE WHEN json_valid(associations) THEN associations END,
                       '$.contacts.results[*]'
                   ) AS entries
            FROM current_deals
        )
    )
),
credits AS (
    SELECT DISTINCT ON (deal_id) deal_id, account_id, company
    FROM links JOIN current_contacts ON id = contact_id
    WHERE company != ''
    ORDER BY place
)
SELECT account_id, company, count(*) AS won_deals, sum(amount) AS won_amount
FROM current_deals LEFT JOIN credits ON deal_id = id
WHERE dealstage = 'closedwon'
GROUP BY ALL
