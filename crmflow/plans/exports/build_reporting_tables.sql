WITH offers AS (
    SELECT id, archived, updated_at, (0, staged_no) AS arrival, dealname, pipeline, dealstage,
           dealtype, amount, createdate, closedate, days_to_close
    FROM staged_rows
    UNION ALL
    SELECT id, archived, updated_at, (1, delivery_no), dealname, pipeline, dealstage,
           properties['dealtype'], amount, TIME_TEXT(properties['createdate']),
           properties['closedate'], properties['days_to_close']
    FROM deal_deliveries
),
winners AS (
    SELECT DISTINCT ON (id) * FROM offers WHERE id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, arrival DESC
)
SELECT id, dealname, pipeline, dealstage, dealtype,
       CASE dealstage WHEN 'closedwon' THEN 'won' WHEN 'closedlost' THEN 'lost' ELSE 'open' END
           AS status,
       amount,
       CAST(createdate AS DATE) AS created_day,
       CAST(TIME_TEXT(closedate) AS DATE) AS close_day,
       NUMBER_TEXT(days_to_close) AS days_to_close,
       updated_at
FROM winners
WHERE archived IS NOT TRUE
