WITH successions AS (
    SELECT account_id, extract_id,
           lag(extract_id) OVER (PARTITION BY account_id ORDER BY extract_id) AS previous_extract_id
    FROM extracts
    WHERE object_type = 'deals' AND complete
    QUALIFY previous_extract_id IS NOT NULL
),
held AS (
    SELECT DISTINCT ON (account_id, extract_id, id)
           account_id, extract_id AS held_in, id, coalesce(properties, MAP {}) AS properties
    FROM listed_deals
    WHERE id IS NOT NULL
    ORDER BY page_no DESC, pos DESC
),
compared AS (
    SELECT account_id, extract_id, id, previous_extract_id,
           CASE WHEN earlier.held_in IS NULL THEN 'added'
                WHEN later.held_in IS NULL THEN 'removed' ELSE 'changed' END AS change,
           earlier.properties AS old_values, later.properties AS new_values
    FROM (FROM successions JOIN held USING (account_id) WHERE held_in = previous_extract_id) earlier
    FULL JOIN (FROM successions JOIN held USING (account_id) WHERE held_in = extract_id) later
        USING (account_id, extract_id, previous_extract_id, id)
)
SELECT account_id, extract_id, id, previous_extract_id, change,
       list_sort([
           name FOR name IN list_distinct(map_keys(old_values) || map_keys(new_values))
           IF old_values[name] IS DISTINCT FROM new_values[name]
       ]).list_concat([]) AS changed_properties
FROM compared
WHERE change != 'changed' OR len(changed_properties) > 0
