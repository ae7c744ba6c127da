WITH RECURSIVE direct AS (
    SELECT account_id, object_type, formula.name AS property_name, input.name AS depends_on
    FROM definitions formula
    JOIN definitions input USING (response_id, account_id, object_type, is_latest, is_last_of_name)
    WHERE is_latest AND is_last_of_name
      AND list_contains(regexp_extract_all(formula.calculation_formula, '\w+'), input.name)
),
paths AS (
    SELECT *, 1 AS hops, count(*) OVER (PARTITION BY account_id, object_type) AS longest FROM direct
    UNION
    SELECT account_id, object_type, paths.property_name, direct.depends_on, hops + 1, longest
    FROM paths JOIN direct USING (account_id, object_type)
    WHERE direct.property_name = paths.depends_on AND hops < longest
)
SELECT account_id, object_type, property_name, depends_on, min(hops) AS hops
FROM paths
GROUP BY ALL
