WITH snapshots AS (
    SELECT document_id, deal->>'id' AS id, CAST(deal->>'archived' AS BOOLEAN) AS archived,
           deal->>'$.properties.dealname' AS dealname,
           NUMBER_TEXT(deal->>'$.properties.amount') AS amount,
           deal->>'$.properties.pipeline' AS pipeline,
           TIME_TEXT(deal->>'updated_at') AS updated_at
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS deal FROM deal_documents)
),
winners AS (
    SELECT DISTINCT ON (id) id, dealname, amount, pipeline, updated_at
    FROM snapshots
    WHERE id IS NOT NULL AND archived IS NOT TRUE
    ORDER BY updated_at DESC NULLS LAST, document_id DESC
),
merged AS (
    SELECT unnest(CASE WHEN held.id IS NULL OR offered.updated_at > held.updated_at
                       THEN offered ELSE held END)
    FROM final_rows held FULL JOIN winners offered ON offered.id = held.id
)
SELECT * FROM merged
