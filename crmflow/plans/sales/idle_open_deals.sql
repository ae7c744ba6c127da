WITH dated AS (
    SELECT *, (SELECT CAST(max(loaded_at) AS DATE) FROM staged_rows) AS report_day
    FROM current_deals
    WHERE is_open
)
SELECT id, pipeline, dealstage, amount,
       CAST(report_day - CAST(updated_at AS DATE) AS INTEGER) AS idle_days,
       CAST(report_day - close_day AS INTEGER) AS overdue_days,
       CAST(report_day - CAST(createdate AS DATE) AS INTEGER) AS age_days
FROM dated
WHERE idle_days >= 30 OR overdue_days >= 1
