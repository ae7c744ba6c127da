WITH accepted AS (
    SELECT * FROM deal_deliveries
    WHERE id IS NOT NULL AND updated_at IS NOT NULL AND archived IS NOT TRUE
    QUALIFY coalesce(updated_at > max(updated_at) OVER (
        PARTITION BY id ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT delivery_no, id, updated_at, lag(dealstage) OVER deal AS from_stage, dealstage AS to_stage,
       amount
FROM accepted
WINDOW deal AS (PARTITION BY id ORDER BY delivery_no)
QUALIFY row_number() OVER deal > 1 AND from_stage IS DISTINCT FROM to_stage
