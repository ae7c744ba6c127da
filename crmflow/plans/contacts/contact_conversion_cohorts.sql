WITH links AS (
    SELECT dealstage = 'closedwon' AS won, TIME_TEXT(closedate) AS closed_at,
           unnest(json_extract_string(
               CASE WHEN json_valid(associations) THEN associations END, '$.contacts.results[*].id'
           )) AS linked_id
    FROM current_deals
),
contacts AS (
    SELECT id, account_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
           count(linked_id) > 0 AS has_deal, bool_or(won) AS is_customer,
           min(epoch_us(closed_at) - epoch_us(created_at))
               FILTER (won AND closed_at >= created_at) AS wait
    FROM current_contacts LEFT JOIN links ON linked_id = id
    GROUP BY ALL
)
SELECT account_id, cohort_month, count(*) AS contact_count,
       count(*) FILTER (has_deal) AS with_deal, count(*) FILTER (is_customer) AS customers,
       customers / contact_count AS conversion, avg(wait) / 86400e6 AS mean_days_to_win
FROM contacts
GROUP BY account_id, cohort_month
