WITH loads AS (
    SELECT loaded_at, count(*) AS staged, count(*) - count(id) AS rejected,
           count(DISTINCT id) AS offered
    FROM staged_rows
    GROUP BY ALL
),
offers AS (
    SELECT DISTINCT ON (id, loaded_at) id, loaded_at, updated_at, amount
    FROM staged_rows
    WHERE id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, staged_no DESC
),
-- The row that the table holds after a load is the first offer with the greatest version so far,
-- unless the very first offer had no version.
held AS (
    SELECT DISTINCT ON (loads.loaded_at, id) loads.loaded_at, amount,
           offers.loaded_at = loads.loaded_at AS is_fresh, offers.loaded_at = first_load AS is_first
    FROM loads
    JOIN (
        SELECT *, first(loaded_at) OVER deal AS first_load,
               first(updated_at) OVER deal AS first_version
        FROM offers
        WINDOW deal AS (PARTITION BY id ORDER BY loaded_at)
    ) offers ON offers.loaded_at <= loads.loaded_at
    WHERE offers.loaded_at = first_load OR first_version IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, offers.loaded_at
)
SELECT loaded_at, staged, rejected,
       count(*) FILTER (is_fresh AND is_first) AS inserted,
       count(*) FILTER (is_fresh AND NOT is_first) AS updated,
       offered - inserted - updated AS ignored,
       count(is_fresh) AS final_rows,
       coalesce(sum(amount), 0) AS final_amount
FROM loads LEFT JOIN held USING (loaded_at)
GROUP BY loaded_at, staged, rejected, offered
