WITH starts AS (
    SELECT * FROM deal_versions
    QUALIFY (dealname, amount, pipeline, dealstage) IS DISTINCT FROM
        lag((dealname, amount, pipeline, dealstage)) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, row_number() OVER deal AS period_no, updated_at AS valid_from,
       lead(updated_at) OVER deal AS valid_to, valid_to IS NULL AS is_current,
       dealname, amount, pipeline, dealstage
FROM starts
WINDOW deal AS (PARTITION BY id ORDER BY updated_at)
