WITH funnel (stage_no, dealstage) AS (
    VALUES (1, 'prospect'), (2, 'qualified'), (3, 'demo'), (4, 'proposal'), (5, 'contract'),
           (6, 'closedwon')
),
furthest AS (
    SELECT id, max(stage_no) AS progress FROM staged_rows JOIN funnel USING (dealstage) GROUP BY id
),
steps AS (
    SELECT pipeline, progress, unnest([1, 2, 3, 4, 5, 6]) AS stage_no
    FROM furthest JOIN current_deals USING (id)
)
SELECT pipeline, stage_no, dealstage, count(*) FILTER (progress >= stage_no) AS reached,
       reached / nullif(lag(reached) OVER (PARTITION BY pipeline ORDER BY stage_no), 0)
           AS conversion
FROM steps JOIN funnel USING (stage_no)
GROUP BY pipeline, stage_no, dealstage
