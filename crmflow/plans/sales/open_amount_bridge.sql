WITH states AS (
    SELECT DISTINCT ON (id, month_end) id, last_day(updated_at) AS month_end, dealstage, is_open,
           CASE WHEN is_open THEN coalesce(amount, 0) ELSE 0 END AS open_amount
    FROM deal_versions
    ORDER BY updated_at DESC
)
SELECT now.month_end,
       CASE WHEN was.is_open AND now.dealstage = 'closedwon' THEN 'won'
            WHEN was.is_open AND now.dealstage = 'closedlost' THEN 'lost'
            WHEN now.is_open AND was.id IS NULL THEN 'new'
            WHEN now.is_open AND NOT was.is_open THEN 'reopened'
            WHEN now.open_amount > was.open_amount THEN 'raised'
            WHEN now.open_amount < was.open_amount THEN 'lowered' END AS movement,
       count(*) AS deals,
       sum(now.open_amount - coalesce(was.open_amount, 0)) AS amount_change
FROM states now ASOF LEFT JOIN states was ON was.id = now.id AND was.month_end < now.month_end
WHERE movement IS NOT NULL
GROUP BY ALL
