WITH expectations AS (
    SELECT id, updated_at, close_day,
           close_day - lag(close_day) OVER (PARTITION BY id ORDER BY updated_at) AS push
    FROM deal_versions
    WHERE is_open AND close_day IS NOT NULL
)
SELECT id, count(*) FILTER (push > 0) AS pushes, CAST(max(push) AS INTEGER) AS longest_push,
       arg_min(close_day, updated_at) AS first_close_day,
       arg_max(close_day, updated_at) AS last_close_day,
       CAST(last_close_day - first_close_day AS INTEGER) AS net_days
FROM expectations
GROUP BY id
HAVING pushes > 0
