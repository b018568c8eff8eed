-- One typed row per value of every catalogue body, in body order.
WITH vals AS (
    SELECT pull_id, object_type, generate_subscripts(vs, 1) - 1 AS position, unnest(vs) AS v
    FROM (SELECT *, json_extract(body, '$.*') AS vs FROM catalogue_pulls)
),
typed AS (
    SELECT pull_id, CAST(position AS INTEGER) AS position, object_type,
        CASE object_type WHEN 'providercatalogue' THEN v->>'providerCatalogueId'
                         WHEN 'modelcatalogue' THEN v->>'modelCatalogueId'
                         WHEN 'mcpservercatalogue' THEN v->>'mcpServerCatalogueId'
                         WHEN 'mcptoolcatalogue' THEN v->>'mcpToolCatalogueId' END AS id_text,
        CASE object_type WHEN 'modelcatalogue' THEN v->>'providerCatalogueId'
                         WHEN 'mcptoolcatalogue' THEN v->>'mcpServerCatalogueId' END AS parent_text,
        v->>'name' AS name,
        coalesce((v->>'isDeleted') = 'true', false) AS is_deleted
    FROM vals
)
SELECT pull_id, position, object_type,
       CASE WHEN regexp_full_match(id_text, '[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS entity_id,
       name,
       CASE WHEN regexp_full_match(parent_text, '[0-9]+') THEN TRY_CAST(parent_text AS BIGINT) END AS parent_id,
       is_deleted
FROM typed
