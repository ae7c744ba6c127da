WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, company) AS size
    FROM (
        SELECT DISTINCT account_id, company,
               substring(company, unnest(range(1, length(company) - 1)), 3) AS gram
        FROM current_contacts
    )
)
SELECT account_id, a.company AS name_a, b.company AS name_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b USING (account_id, gram)
WHERE a.company < b.company
GROUP BY account_id, a.company, b.company, a.size, b.size
HAVING count(*) >= 0.6 * (a.size + b.size - count(*))
