-- The ten most frequently changed entities per customer.
WITH pages AS (SELECT * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, cycle_no, pair_order, page_no, customer_id, tenant_id,
           generate_subscripts(ents, 1) - 1 AS pos, unnest(ents) AS e
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id,
        e->>'entityType' AS entity_type, e->>'action' AS action,
        CASE WHEN regexp_full_match(e->>'entityId', '[0-9]+') THEN TRY_CAST(e->>'entityId' AS BIGINT) END AS entity_id,
        CASE WHEN regexp_full_match(e->>'changedAt', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})')
             THEN TRY_CAST(e->>'changedAt' AS TIMESTAMPTZ) END AS changed_at,
        CASE WHEN regexp_full_match(e->>'changedBy', '[0-9]+') THEN TRY_CAST(e->>'changedBy' AS BIGINT) END AS changed_by
    FROM entries
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, tenant_id, change_id
                                     ORDER BY cycle_no, pair_order, page_no, fetch_id, pos) AS rn
        FROM typed WHERE change_id IS NOT NULL)
    WHERE rn = 1
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, entity_type, entity_id, changes FROM (
    SELECT customer_id, entity_type, entity_id, count(*) AS changes,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, entity_type, entity_id) AS rank
    FROM firsts WHERE entity_type IS NOT NULL AND entity_id IS NOT NULL GROUP BY customer_id, entity_type, entity_id)
WHERE rank <= 10
