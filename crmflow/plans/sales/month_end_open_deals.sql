WITH months AS (
    SELECT unnest(generate_series(
               date_trunc('month', min(updated_at)), max(updated_at), INTERVAL 1 MONTH
           )) AS month_start
    FROM deal_versions
),
states AS (
    SELECT DISTINCT ON (month_start, id) month_start, dealstage, amount, is_open
    FROM months JOIN deal_versions ON updated_at < month_start + INTERVAL 1 MONTH
    ORDER BY updated_at DESC
)
SELECT last_day(month_start) AS month_end, dealstage,
       count(*) AS open_deals, coalesce(sum(amount), 0) AS open_amount
FROM states
WHERE is_open
GROUP BY ALL
