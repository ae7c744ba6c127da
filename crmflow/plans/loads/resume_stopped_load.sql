WITH received AS (
    SELECT *, CAST(date_trunc('month', received_at) AS DATE) AS load_month FROM deal_deliveries
),
loads AS (
    SELECT load_month, count(*) FILTER (archived IS NOT TRUE) AS staged,
           count(*) FILTER (archived IS NOT TRUE AND id IS NULL) AS rejected
    FROM received
    GROUP BY ALL
),
offers AS (
    SELECT id, DATE '-infinity' AS load_month, updated_at, amount FROM final_rows
    UNION ALL (
        SELECT DISTINCT ON (id, load_month) id, load_month, updated_at, amount
        FROM received
        WHERE id IS NOT NULL AND archived IS NOT TRUE
        ORDER BY updated_at DESC NULLS LAST, delivery_no DESC
    )
),
-- The row that the table holds after a load is the first offer with the greatest version so far,
-- unless the very first offer had no version.
held AS (
    SELECT DISTINCT ON (loads.load_month, id) loads.load_month, amount,
           offers.load_month = loads.load_month AS is_fresh,
           offers.load_month = first_load AS is_first
    FROM loads
    JOIN (
        SELECT *, first(load_month) OVER deal AS first_load,
               first(updated_at) OVER deal AS first_version
        FROM offers
        WINDOW deal AS (PARTITION BY id ORDER BY load_month)
    ) offers ON offers.load_month <= loads.load_month
    WHERE offers.load_month = first_load OR first_version IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, offers.load_month
)
SELECT load_month, staged, rejected,
       count(*) FILTER (is_fresh AND is_first) AS inserted,
       count(*) FILTER (is_fresh AND NOT is_first) AS updated,
       count(is_fresh) AS final_rows,
       sum(amount) AS final_amount
FROM loads LEFT JOIN held USING (load_month)
GROUP BY ALL
