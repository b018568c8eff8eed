-- USER entries of distinct pages, with the key, name and normalized tombstone flag.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, customer_id, generate_subscripts(ents, 1) - 1 AS position, unnest(ents) AS e
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
)
SELECT fetch_id, CAST(position AS INTEGER) AS position, customer_id,
    CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id,
    CASE WHEN regexp_full_match(coalesce(e->'machine'->>'userId', e->'machine'->>'id'), '[0-9]+')
         THEN TRY_CAST(coalesce(e->'machine'->>'userId', e->'machine'->>'id') AS BIGINT) END AS user_id,
    coalesce(e->'machine'->>'userName', e->'machine'->>'email') AS name,
    e->>'action' AS action,
    (coalesce((e->>'action') = 'DELETE', false) OR coalesce((e->'machine'->>'isDeleted') = 'true', false)
     OR coalesce((e->'machine'->>'op') = 'delete', false)) AS is_tombstone
FROM entries WHERE (e->>'entityType') = 'USER'
