-- What each global pull did to each entity it carried, replaying the four catalogue types pull by pull.
WITH vals AS (
    SELECT pull_id, cycle_no, fetched_at, object_type, generate_subscripts(vs, 1) - 1 AS pos, unnest(vs) AS v
    FROM (SELECT *, json_extract(body, '$.*') AS vs FROM catalogue_pulls
          WHERE object_type IN ('providercatalogue', 'modelcatalogue', 'mcpservercatalogue', 'mcptoolcatalogue'))
),
staged AS (
    SELECT pull_id, cycle_no, fetched_at, object_type, pos,
        CASE WHEN regexp_full_match(id_text, '[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS k,
        v->>'name' AS name,
        CASE WHEN regexp_full_match(parent_text, '[0-9]+') THEN TRY_CAST(parent_text AS BIGINT) END AS parent,
        parent_text IS NOT NULL OR object_type IN ('modelcatalogue', 'mcptoolcatalogue') AS has_parent,
        coalesce((v->>'isDeleted') = 'true', false) AS tomb
    FROM (SELECT *,
            CASE object_type WHEN 'providercatalogue' THEN v->>'providerCatalogueId'
                             WHEN 'modelcatalogue' THEN v->>'modelCatalogueId'
                             WHEN 'mcpservercatalogue' THEN v->>'mcpServerCatalogueId'
                             ELSE v->>'mcpToolCatalogueId' END AS id_text,
            CASE object_type WHEN 'modelcatalogue' THEN v->>'providerCatalogueId'
                             WHEN 'mcptoolcatalogue' THEN v->>'mcpServerCatalogueId' END AS parent_text
          FROM vals)
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY object_type, pull_id, k ORDER BY pos DESC) AS rn
        FROM staged WHERE k IS NOT NULL)
    WHERE rn = 1 AND (tomb OR (name IS NOT NULL
                              AND (object_type NOT IN ('modelcatalogue', 'mcptoolcatalogue') OR parent IS NOT NULL)))
),
replayed AS (
    SELECT *,
        coalesce(bool_or(NOT tomb) OVER before, false) AS prev_exists,
        last_value(CASE WHEN NOT tomb THEN name END IGNORE NULLS) OVER before AS prev_name,
        last_value(CASE WHEN NOT tomb THEN parent END IGNORE NULLS) OVER before AS prev_parent,
        coalesce(lag(tomb) OVER w, false) AS prev_deleted
    FROM winners
    WINDOW w AS (PARTITION BY object_type, k ORDER BY cycle_no, fetched_at, pull_id),
           before AS (PARTITION BY object_type, k ORDER BY cycle_no, fetched_at, pull_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT pull_id, object_type, k AS entity_id,
    CASE WHEN tomb THEN CASE WHEN prev_exists AND NOT prev_deleted THEN 'deleted' ELSE 'unchanged' END
         WHEN NOT prev_exists THEN 'inserted'
         WHEN prev_deleted THEN 'revived'
         WHEN prev_name IS DISTINCT FROM name OR prev_parent IS DISTINCT FROM parent THEN 'updated'
         ELSE 'unchanged' END AS change
FROM replayed
