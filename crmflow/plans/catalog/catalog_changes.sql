WITH successions AS (
    SELECT account_id, object_type, response_id AS later_id,
           lag(response_id) OVER (PARTITION BY account_id, object_type ORDER BY response_id)
               AS earlier_id
    FROM responses
    QUALIFY earlier_id IS NOT NULL
),
entries AS (
    FROM successions JOIN definitions USING (account_id, object_type) WHERE is_last_of_name
)
SELECT later_id AS response_id, name AS property_name, account_id, object_type,
       CASE WHEN was.entry_pos IS NULL THEN 'added'
            WHEN now.entry_pos IS NULL THEN 'removed' ELSE 'changed' END AS change,
       [field FOR field IN [
           CASE WHEN was.archived IS DISTINCT FROM now.archived THEN 'archived' END,
           CASE WHEN was.calculation_formula IS DISTINCT FROM now.calculation_formula
                THEN 'calculation_formula' END,
           CASE WHEN was.field_type IS DISTINCT FROM now.field_type THEN 'field_type' END,
           CASE WHEN was.label IS DISTINCT FROM now.label THEN 'label' END,
           CASE WHEN was.type IS DISTINCT FROM now.type THEN 'type' END
       ] IF field IS NOT NULL AND was.entry_pos + now.entry_pos IS NOT NULL] AS changed_fields,
       was.type AS old_type, now.type AS new_type
FROM (FROM entries WHERE response_id = earlier_id) was
FULL JOIN (FROM entries WHERE response_id = later_id) now
    USING (account_id, object_type, later_id, name)
WHERE change != 'changed' OR len(changed_fields) > 0
