WITH months AS (
    SELECT CAST(date_trunc('month', close_day) AS DATE) AS close_month, dealtype,
           count(*) FILTER (dealstage = 'closedwon') AS won,
           count(*) FILTER (dealstage = 'closedlost') AS lost,
           won / count(*) AS win_rate,
           coalesce(sum(amount) FILTER (dealstage = 'closedwon'), 0) AS won_amount,
           median(CAST(NUMBER_TEXT(days_to_close) AS DOUBLE)) FILTER (dealstage = 'closedwon')
               AS median_days
    FROM current_deals
    WHERE NOT is_open
    GROUP BY close_month, dealtype
)
SELECT *, CASE WHEN close_month IS NOT NULL THEN sum(won_amount) OVER (
              PARTITION BY dealtype, year(close_month) ORDER BY close_month
          ) END AS year_to_date
FROM months
