WITH ordered AS (
    SELECT *, max(updated_at) OVER (
               PARTITION BY object_type, id ORDER BY delivery_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM deliveries
    JOIN (SELECT object_type, delivery_no, count(*) AS times FROM feed_rows GROUP BY ALL)
        USING (object_type, delivery_no)
)
SELECT object_type, CAST(received_at AS DATE) AS received_day,
       count(*) AS deliveries,
       CAST(sum(times - 1) AS BIGINT) AS copies,
       count(*) - count(updated_at) AS unversioned,
       count(id) FILTER (updated_at < newest_before) AS out_of_order,
       CAST(floor(max(epoch_us(received_at) - epoch_us(updated_at)) / 1e6) AS BIGINT)
           AS max_lag_seconds
FROM ordered
GROUP BY ALL
