WITH checked AS (
    SELECT DISTINCT delivery_no, account_id, id,
           unnest(['id', 'created_at', 'updated_at', 'amount', 'createdate']) AS field,
           unnest([id, created_at, updated_at, properties['amount'], properties['createdate']])
               AS raw_value
    FROM deal_updates
    WHERE archived IS NOT TRUE
)
SELECT delivery_no, field, account_id, id,
       CASE WHEN field = 'id' THEN CASE WHEN raw_value IS NULL THEN 'missing' END
            WHEN coalesce(trim(raw_value, ' '), '') = ''
                THEN CASE WHEN field = 'updated_at' THEN 'missing' END
            WHEN field = 'amount'
                THEN CASE WHEN NUMBER_TEXT(raw_value) IS NULL THEN 'unreadable' END
            WHEN TIME_TEXT(raw_value) IS NULL THEN 'unreadable' END AS problem,
       raw_value
FROM checked
WHERE problem IS NOT NULL
