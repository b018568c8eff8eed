-- Global provider dimension: providercatalogue pulls applied in (cycle_no, fetched_at, pull_id)
-- order; within a body the later entity with a key wins.
WITH pulls AS (SELECT * FROM catalogue_pulls WHERE object_type = 'providercatalogue'),
vals AS (
    SELECT pull_id, cycle_no, fetched_at, generate_subscripts(vs, 1) - 1 AS pos, unnest(vs) AS v
    FROM (SELECT *, json_extract(body, '$.*') AS vs FROM pulls)
),
staged AS (
    SELECT pull_id, cycle_no, fetched_at, pos,
           CASE WHEN regexp_full_match(v->>'providerCatalogueId', '[0-9]+')
                THEN TRY_CAST(v->>'providerCatalogueId' AS BIGINT) END AS provider_id,
           v->>'name' AS name,
           coalesce(lower(v->>'isDeleted') IN ('true', 't', 'yes', 'y', '1'), false) AS tomb
    FROM vals
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pull_id, provider_id ORDER BY pos DESC) AS rn
        FROM staged WHERE provider_id IS NOT NULL)
    WHERE rn = 1 AND (tomb OR name IS NOT NULL)
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY cycle_no DESC, fetched_at DESC, pull_id DESC) AS last_any,
              row_number() OVER (PARTITION BY provider_id, tomb ORDER BY cycle_no DESC, fetched_at DESC, pull_id DESC) AS last_kind
    FROM winners
)
SELECT v.provider_id, v.name, a.tomb AS is_deleted
FROM ordered v JOIN ordered a ON a.provider_id = v.provider_id AND a.last_any = 1
WHERE NOT v.tomb AND v.last_kind = 1
