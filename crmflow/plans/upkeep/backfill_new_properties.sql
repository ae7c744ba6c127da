SELECT id, final.dealname, final.amount, final.pipeline, updated_at,
       bag['lead_source'] AS lead_source, bag['region'] AS region,
       NUMBER_TEXT(bag['seats']) AS seats, TIME_TEXT(bag['renewal_date']) AS renewal_date,
       staged_no AS filled_from
FROM final_rows final
LEFT JOIN (
    SELECT id, updated_at, staged_no,
           from_json(
               CASE WHEN json_valid(properties) THEN properties END, '"MAP(VARCHAR, VARCHAR)"'
           ) AS bag
    FROM deal_versions
) USING (id, updated_at)
