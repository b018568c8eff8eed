-- Global MCP server dimension from mcpservercatalogue pulls in apply order.
WITH pulls AS (SELECT * FROM catalogue_pulls WHERE object_type = 'mcpservercatalogue'),
vals AS (
    SELECT pull_id, cycle_no, fetched_at, generate_subscripts(vs, 1) - 1 AS pos, unnest(vs) AS v
    FROM (SELECT *, json_extract(body, '$.*') AS vs FROM pulls)
),
staged AS (
    SELECT pull_id, cycle_no, fetched_at, pos,
           CASE WHEN regexp_full_match(v->>'mcpServerCatalogueId', '[0-9]+') THEN TRY_CAST(v->>'mcpServerCatalogueId' AS BIGINT) END AS k,
           v->>'name' AS name,
           coalesce((v->>'isDeleted') = 'true', false) AS tomb
    FROM vals
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pull_id, k ORDER BY pos DESC) AS rn
        FROM staged WHERE k IS NOT NULL)
    WHERE rn = 1 AND (tomb OR (name IS NOT NULL))
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY cycle_no DESC, fetched_at DESC, pull_id DESC) AS last_any,
              row_number() OVER (PARTITION BY k, tomb ORDER BY cycle_no DESC, fetched_at DESC, pull_id DESC) AS last_kind
    FROM winners
)
SELECT v.k AS mcp_server_id, v.name, a.tomb AS is_deleted
FROM ordered v JOIN ordered a ON a.k = v.k AND a.last_any = 1
WHERE NOT v.tomb AND v.last_kind = 1
