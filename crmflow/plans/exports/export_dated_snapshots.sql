SELECT delivery_no, id, archived,
       CAST(created_at AS DATE) AS created_at, CAST(updated_at AS DATE) AS updated_at,
       dealname, properties['description'] AS description,
       CAST(coalesce(len([v FOR v IN map_values(properties) IF v IS NULL]), 0) AS INTEGER)
           AS null_properties
FROM deal_deliveries
WHERE archived IS NOT TRUE
