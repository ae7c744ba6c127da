WITH stays AS (
    SELECT id, dealstage, updated_at AS began
    FROM deal_versions
    WHERE dealstage IS NOT NULL
    QUALIFY dealstage IS DISTINCT FROM lag(dealstage) OVER (PARTITION BY id ORDER BY updated_at)
),
moves AS (
    SELECT id, dealstage AS from_stage, lead(dealstage) OVER deal AS to_stage,
           (lead(epoch_us(began)) OVER deal - epoch_us(began)) / 86400e6 AS days
    FROM stays
    WINDOW deal AS (PARTITION BY id ORDER BY began)
)
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT id) AS deals,
       avg(days) AS mean_days, max(days) AS longest_days
FROM moves
WHERE to_stage IS NOT NULL
GROUP BY ALL
