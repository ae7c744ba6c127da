WITH exported AS (
    SELECT DISTINCT ON (id) id, dealname, amount, pipeline,
           count(*) OVER (PARTITION BY id) AS copies
    FROM listed_deals
    WHERE is_current AND id IS NOT NULL
    ORDER BY TIME_TEXT(properties['hs_lastmodifieddate']) DESC NULLS LAST,
             amount DESC NULLS LAST, dealname DESC NULLS LAST, pipeline DESC NULLS LAST
)
SELECT final_rows.*, coalesce(copies, 0) AS snapshots FROM final_rows LEFT JOIN exported USING (id)
UNION ALL
SELECT id, dealname, amount, pipeline, NULL, copies FROM exported ANTI JOIN final_rows USING (id)
