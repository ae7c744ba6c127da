SELECT account_id, object_type, entry_pos, CAST(place - 1 AS INTEGER) AS option_pos,
       name AS property_name, choice.value AS option_value, choice.label AS option_label,
       choice.display_order AS display_order, choice.hidden AS hidden
FROM (
    SELECT account_id, object_type, entry_pos, name,
           unnest(options) AS choice, generate_subscripts(options, 1) AS place
    FROM definitions
    WHERE is_latest
)
