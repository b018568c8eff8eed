-- Every final model with its provider's name and flags (NULL when the provider is unknown).
WITH models AS (
    WITH pulls AS (SELECT * FROM catalogue_pulls WHERE object_type = 'modelcatalogue'),
    vals AS (
        SELECT pull_id, cycle_no, fetched_at, generate_subscripts(vs, 1) - 1 AS pos, unnest(vs) AS v
        FROM (SELECT *, json_extract(body, '$.*') AS vs FROM pulls)
    ),
    staged AS (
        SELECT pull_id, cycle_no, fetched_at, pos,
               CASE WHEN regexp_full_match(v->>'modelCatalogueId', '[0-9]+') THEN TRY_CAST(v->>'modelCatalogueId' AS BIGINT) END AS k,
               v->>'name' AS name,
               CASE WHEN regexp_full_match(v->>'providerCatalogueId', '[0-9]+') THEN TRY_CAST(v->>'providerCatalogueId' AS BIGINT) END AS provider_id,
               coalesce((v->>'isDeleted') = 'true', false) AS tomb
        FROM vals
    ),
    winners AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY pull_id, k ORDER BY pos DESC) AS rn
            FROM staged WHERE k IS NOT NULL)
        WHERE rn = 1 AND (tomb OR (name IS NOT NULL AND provider_id IS NOT NULL))
    ),
    ordered AS (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY cycle_no DESC, fetched_at DESC, pull_id DESC) AS last_any,
                  row_number() OVER (PARTITION BY k, tomb ORDER BY cycle_no DESC, fetched_at DESC, pull_id DESC) AS last_kind
        FROM winners
    )
    SELECT v.k AS model_id, v.name, v.provider_id, a.tomb AS is_deleted
    FROM ordered v JOIN ordered a ON a.k = v.k AND a.last_any = 1
    WHERE NOT v.tomb AND v.last_kind = 1
),
providers AS (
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
               coalesce((v->>'isDeleted') = 'true', false) AS tomb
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
)
SELECT m.model_id, m.name AS model_name, m.provider_id, p.name AS provider_name, p.is_deleted AS provider_deleted,
       m.is_deleted AS model_deleted
FROM models m LEFT JOIN providers p ON p.provider_id = m.provider_id
