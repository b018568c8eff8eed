-- Winning USER entry per distinct page and (customer, key): highest id, NULL ids last, ties to later position.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, customer_id, generate_subscripts(ents, 1) - 1 AS position, unnest(ents) AS e
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
),
staged AS (
    SELECT fetch_id, customer_id, CAST(position AS INTEGER) AS position,
        CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id,
        CASE WHEN regexp_full_match(coalesce(e->'machine'->>'userId', e->'machine'->>'id'), '[0-9]+')
             THEN TRY_CAST(coalesce(e->'machine'->>'userId', e->'machine'->>'id') AS BIGINT) END AS user_id
    FROM entries WHERE (e->>'entityType') = 'USER'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, customer_id, user_id
                                 ORDER BY change_id DESC NULLS LAST, position DESC) AS rn,
              count(*) OVER (PARTITION BY fetch_id, customer_id, user_id) AS group_size
    FROM staged
)
SELECT fetch_id, customer_id, user_id, position, change_id, group_size FROM ranked WHERE rn = 1
