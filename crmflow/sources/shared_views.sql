-- The sources as views, shared by the plain SQL of all jobs.
WITH RECURSIVE
landed_pages AS (
    SELECT DISTINCT 'contacts' AS object_type, * FROM contact_pages
    UNION ALL
    SELECT DISTINCT 'deals' AS object_type, * FROM deal_pages
),
readable_pages AS (
    SELECT object_type, account_id, extract_id, page_no, after_cursor,
           UTC_TIME(landed_at) AS landed_at,
           json_extract(page, '$.results[*]') AS results,
           json_extract_string(page, '$.paging.next.after') AS next_cursor
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS page FROM landed_pages)
    WHERE json_type(page, '$.results') = 'ARRAY'
),
reached_pages AS (
    SELECT * FROM readable_pages WHERE page_no = 0 AND after_cursor IS NULL
    UNION ALL
    SELECT later.*
    FROM readable_pages later
    JOIN reached_pages earlier USING (object_type, account_id, extract_id)
    WHERE later.page_no = earlier.page_no + 1 AND later.after_cursor = earlier.next_cursor
),
extracts AS (
    SELECT *,
           extract_id = max(extract_id) OVER account AS is_newest,
           complete AND extract_id = max(extract_id) FILTER (complete) OVER account AS is_current
    FROM (
        SELECT object_type, account_id, extract_id,
               bool_or(reached.results IS NOT NULL AND reached.next_cursor IS NULL) AS complete
        FROM landed_pages
        LEFT JOIN reached_pages reached USING (object_type, account_id, extract_id, page_no)
        GROUP BY ALL
    )
    WINDOW account AS (PARTITION BY object_type, account_id)
),
page_records AS (
    SELECT object_type, account_id, extract_id, page_no, CAST(place - 1 AS INTEGER) AS pos,
           (extract_id, account_id, page_no, place) AS arrival,
           record.id AS id, record.archived AS archived, record.properties AS properties,
           TIME_TEXT(record.archived_at) AS archived_at,
           TIME_TEXT(record.created_at) AS created_at,
           TIME_TEXT(record.updated_at) AS updated_at,
           record.object_write_trace_id AS object_write_trace_id,
           record.properties_with_history IS NOT NULL AS has_history,
           record.properties['dealname'] AS dealname,
           NUMBER_TEXT(record.properties['amount']) AS amount,
           record.properties['pipeline'] AS pipeline
    FROM (
        SELECT object_type, account_id, extract_id, page_no,
               generate_subscripts(results, 1) AS place,
               from_json(unnest(results), '{
                   "id": "VARCHAR", "archived": "BOOLEAN", "archived_at": "VARCHAR",
                   "created_at": "VARCHAR", "updated_at": "VARCHAR",
                   "properties_with_history": "VARCHAR",
                   "object_write_trace_id": "VARCHAR", "properties": "MAP(VARCHAR, VARCHAR)"
               }') AS record
        FROM readable_pages
    )
),
reached_records AS (
    SELECT page_records.*, complete, is_newest, is_current
    FROM page_records
    JOIN reached_pages USING (object_type, account_id, extract_id, page_no)
    JOIN extracts USING (object_type, account_id, extract_id)
),
listed_contacts AS (
    SELECT * FROM reached_records WHERE object_type = 'contacts' AND archived IS NOT TRUE
),
listed_deals AS (
    SELECT * FROM reached_records WHERE object_type = 'deals' AND archived IS NOT TRUE
),
feed_rows AS (
    SELECT 'contacts' AS object_type, * FROM contact_updates
    UNION ALL
    SELECT 'deals' AS object_type, * FROM deal_updates
),
deliveries AS (
    SELECT * REPLACE (
               UTC_TIME(received_at) AS received_at,
               TIME_TEXT(archived_at) AS archived_at,
               TIME_TEXT(created_at) AS created_at,
               TIME_TEXT(updated_at) AS updated_at
           )
    FROM (SELECT DISTINCT * FROM feed_rows)
),
deal_deliveries AS (
    SELECT *, properties['dealname'] AS dealname, NUMBER_TEXT(properties['amount']) AS amount,
           properties['pipeline'] AS pipeline, properties['dealstage'] AS dealstage
    FROM deliveries
    WHERE object_type = 'deals'
),
monthly_batches AS (
    SELECT CAST(date_trunc('month', received_at) AS DATE) AS batch_month,
           count(*) FILTER (is_active) AS staged, count(DISTINCT id) FILTER (is_active) AS deals,
           sum(amount) FILTER (is_active) AS total_amount,
           max(updated_at) FILTER (is_active) AS newest_version
    FROM (SELECT *, archived IS NOT TRUE AS is_active FROM deal_deliveries)
    GROUP BY ALL
),
latest_deliveries AS (
    SELECT DISTINCT ON (object_type, id) * FROM deliveries WHERE id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, delivery_no DESC
),
current_records AS (
    SELECT * FROM latest_deliveries WHERE archived IS NOT TRUE
),
current_contacts AS (
    SELECT *, lower(trim(properties['company'], ' ')) AS company,
           CASE WHEN regexp_full_match(trim(properties['email'], ' '), '[^@]+@[^@]+')
                THEN lower(trim(properties['email'], ' ')) END AS address
    FROM current_records
    WHERE object_type = 'contacts'
),
staged_rows AS (
    SELECT * REPLACE (
               UTC_TIME(loaded_at) AS loaded_at,
               UTC_TIME(updated_at) AS updated_at,
               UTC_TIME(createdate) AS createdate
           ),
           CAST(TIME_TEXT(closedate) AS DATE) AS close_day,
           coalesce(dealstage NOT IN ('closedwon', 'closedlost'), true) AS is_open
    FROM deals_staging
),
current_deals AS (
    SELECT DISTINCT ON (id) * FROM staged_rows WHERE id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, staged_no DESC
),
deal_versions AS (
    SELECT DISTINCT ON (id, updated_at) * FROM staged_rows
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY staged_no DESC
),
final_rows AS (
    SELECT id, dealname, amount, pipeline, UTC_TIME(updated_at) AS updated_at FROM deals_final
),
responses AS (
    SELECT *,
           response_id = max(response_id) OVER (PARTITION BY account_id, object_type) AS is_latest
    FROM (SELECT DISTINCT ON (response_id) * FROM property_responses)
),
definitions AS (
    SELECT response_id, account_id, object_type, is_latest, entry_pos, entry.*,
           entry.name IS NOT NULL
               AND entry_pos = max(entry_pos) OVER (PARTITION BY response_id, entry.name)
               AS is_last_of_name
    FROM (
        SELECT * EXCLUDE (results), unnest(results) AS entry,
               CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS entry_pos
        FROM responses
    )
),
named_definitions AS (
    SELECT definitions.*, schemas.name AS schema_name
    FROM definitions
    LEFT JOIN custom_schemas schemas
        ON schemas.account_id = definitions.account_id AND object_type_id = object_type
    WHERE is_latest
)
