WITH win_rates AS (
    SELECT visits.dealstage, avg(CAST(closed.dealstage = 'closedwon' AS INTEGER)) AS win_rate
    FROM (SELECT DISTINCT id, dealstage FROM staged_rows) visits
    JOIN current_deals closed USING (id)
    WHERE NOT closed.is_open
    GROUP BY ALL
)
SELECT CAST(date_trunc('month', close_day) AS DATE) AS close_month, dealstage,
       count(*) AS open_deals, coalesce(sum(amount), 0) AS open_amount, win_rate,
       open_amount * win_rate AS expected_amount
FROM current_deals LEFT JOIN win_rates USING (dealstage)
WHERE is_open
GROUP BY close_month, dealstage, win_rate
