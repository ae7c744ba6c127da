WITH winners AS (
    SELECT DISTINCT ON (id) id, dealname, amount, pipeline, updated_at
    FROM listed_deals
    WHERE id IS NOT NULL AND is_current
    ORDER BY updated_at DESC NULLS LAST, arrival DESC
)
SELECT coalesce(listed.id, held.id) AS id,
       CASE WHEN held.id IS NULL THEN 'missing'
            WHEN listed.id IS NULL THEN 'unlisted'
            WHEN held.updated_at IS NULL THEN 'frozen'
            WHEN listed.updated_at IS NULL THEN 'unversioned'
            WHEN listed.updated_at > held.updated_at THEN 'stale'
            WHEN listed.updated_at < held.updated_at THEN 'ahead'
            WHEN listed.dealname IS DISTINCT FROM held.dealname
              OR listed.amount IS DISTINCT FROM held.amount
              OR listed.pipeline IS DISTINCT FROM held.pipeline THEN 'drifted' END AS finding,
       listed.updated_at AS source_updated_at, held.updated_at AS final_updated_at,
       listed.amount AS source_amount, held.amount AS final_amount
FROM winners listed FULL JOIN final_rows held ON held.id = listed.id
WHERE finding IS NOT NULL
