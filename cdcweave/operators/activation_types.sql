-- Activations per modified entity type (each change counted once per pair) and how many were forced.
WITH pages AS (SELECT * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, cycle_no, pair_order, page_no, customer_id, tenant_id,
           generate_subscripts(ents, 1) - 1 AS pos, unnest(ents) AS e
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
),
acts AS (
    SELECT * FROM (
        SELECT *, CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id,
               row_number() OVER (PARTITION BY customer_id, tenant_id,
                                  CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END
                                  ORDER BY cycle_no, pair_order, page_no, fetch_id, pos) AS rn
        FROM entries WHERE (e->>'entityType') = 'ACTIVATION')
    WHERE rn = 1 AND change_id IS NOT NULL
),
types AS (
    SELECT DISTINCT customer_id, tenant_id, change_id,
           coalesce((e->'machine'->>'isForced') = 'true', false) AS forced,
           unnest(CAST(json_extract_string(e->'machine', '$.modifiedTypes[*]') AS VARCHAR[])) AS modified_type
    FROM acts WHERE json_type(e->'machine'->'modifiedTypes') = 'ARRAY'
)
SELECT modified_type, count(*) AS activations, count(*) FILTER (WHERE forced) AS forced
FROM types WHERE modified_type IS NOT NULL GROUP BY 1
