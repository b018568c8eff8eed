-- Final user dimension: user_dim with every distinct landed change page applied
-- in (cycle_no, pair_order, page_no) order, one winner per page and key.
WITH pages AS (
    SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL
),
entries AS (
    SELECT fetch_id, cycle_no, pair_order, page_no, customer_id,
           generate_subscripts(ents, 1) - 1 AS pos, unnest(ents) AS entry
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
),
staged AS (
    SELECT fetch_id, cycle_no, pair_order, page_no, customer_id, pos,
           CASE WHEN regexp_full_match(entry->>'id', '[0-9]+') THEN TRY_CAST(entry->>'id' AS BIGINT) END AS change_id,
           entry->>'action' AS action,
           CASE WHEN regexp_full_match(coalesce(entry->'machine'->>'userId', entry->'machine'->>'id'), '[0-9]+')
                THEN TRY_CAST(coalesce(entry->'machine'->>'userId', entry->'machine'->>'id') AS BIGINT) END AS user_id,
           coalesce(entry->'machine'->>'userName', entry->'machine'->>'email') AS name,
           (coalesce((entry->>'action') = 'DELETE', false)
            OR coalesce((entry->'machine'->>'isDeleted') = 'true', false)
            OR coalesce((entry->'machine'->>'op') = 'delete', false)) AS tomb
    FROM entries WHERE (entry->>'entityType') = 'USER'
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY fetch_id, customer_id, user_id
                                     ORDER BY change_id DESC NULLS LAST, pos DESC) AS rn
        FROM staged)
    WHERE rn = 1 AND action IS NOT NULL AND user_id IS NOT NULL AND (tomb OR name IS NOT NULL)
),
events AS (
    SELECT customer_id, user_id, 0 AS src, NULL::BIGINT AS cycle_no, NULL::BIGINT AS pair_order,
           NULL::BIGINT AS page_no, NULL::BIGINT AS fetch_id, false AS tomb, true AS stored, name,
           is_deleted AS deleted_after
    FROM user_dim
    UNION ALL
    SELECT customer_id, user_id, 1, cycle_no, pair_order, page_no, fetch_id, tomb, false, name, tomb
    FROM winners
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, user_id
                                 ORDER BY src DESC, cycle_no DESC, pair_order DESC, page_no DESC, fetch_id DESC) AS last_any,
              row_number() OVER (PARTITION BY customer_id, user_id, (stored OR NOT tomb)
                                 ORDER BY src DESC, cycle_no DESC, pair_order DESC, page_no DESC, fetch_id DESC) AS last_val
    FROM events
)
SELECT v.customer_id, v.user_id, v.name, a.deleted_after AS is_deleted
FROM ordered v
JOIN ordered a ON a.customer_id = v.customer_id AND a.user_id = v.user_id AND a.last_any = 1
WHERE (v.stored OR NOT v.tomb) AND v.last_val = 1
