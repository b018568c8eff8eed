-- One typed row per entry of each distinct landed change page.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, customer_id, tenant_id, generate_subscripts(ents, 1) - 1 AS position, unnest(ents) AS e
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
)
SELECT fetch_id, CAST(position AS INTEGER) AS position, customer_id, tenant_id,
    CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id,
    e->>'entityType' AS entity_type, e->>'action' AS action,
    CASE WHEN regexp_full_match(e->>'entityId', '[0-9]+') THEN TRY_CAST(e->>'entityId' AS BIGINT) END AS entity_id,
    CASE WHEN regexp_full_match(e->>'activationId', '[0-9]+') THEN TRY_CAST(e->>'activationId' AS BIGINT) END AS activation_id,
    CASE WHEN regexp_full_match(e->>'txnId', '[0-9]+') THEN TRY_CAST(e->>'txnId' AS BIGINT) END AS txn_id,
    CASE WHEN regexp_full_match(e->>'changedAt', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN TRY_CAST(e->>'changedAt' AS TIMESTAMPTZ) END AS changed_at,
    CASE WHEN regexp_full_match(e->>'changedBy', '[0-9]+') THEN TRY_CAST(e->>'changedBy' AS BIGINT) END AS changed_by,
    nullif(CAST(e->'machine' AS VARCHAR), 'null') AS payload,
    nullif(CAST(e->'human' AS VARCHAR), 'null') AS display_payload
FROM entries
