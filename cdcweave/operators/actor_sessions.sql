-- Work sessions per author: a new session after more than 30 minutes without a change.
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
), gaps AS (
    SELECT customer_id, changed_by, changed_at,
           CASE WHEN lag(changed_at) OVER w IS NULL OR changed_at - lag(changed_at) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM firsts WHERE changed_by IS NOT NULL AND changed_at IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id, changed_by ORDER BY changed_at)
),
sessions AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_id, changed_by ORDER BY changed_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM gaps
)
SELECT customer_id, changed_by, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS changes
FROM sessions GROUP BY customer_id, changed_by, session_no
