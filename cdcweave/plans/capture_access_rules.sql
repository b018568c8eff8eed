-- Both access-rule dimensions: RULE entries routed by ruleType (0/1 LLM, 2/3 MCP), each merged on its own.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, cycle_no, pair_order, page_no, customer_id, generate_subscripts(ents, 1) - 1 AS pos, unnest(ents) AS e
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
),
routed AS (
    SELECT CASE WHEN rt IN (0, 1) THEN 'llm_access_rule' ELSE 'mcp_access_rule' END AS table_name, *
    FROM (SELECT *, CASE WHEN regexp_full_match(e->'machine'->>'ruleType', '-?[0-9]+')
                         THEN TRY_CAST(e->'machine'->>'ruleType' AS INTEGER) END AS rt
          FROM entries WHERE (e->>'entityType') = 'RULE')
    WHERE rt IN (0, 1, 2, 3)
),
staged AS (
    SELECT table_name, fetch_id, cycle_no, pair_order, page_no, customer_id, pos,
           CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id,
           e->>'action' AS action,
           CASE WHEN regexp_full_match(coalesce(e->'machine'->>'ruleId', e->'machine'->>'id'), '[0-9]+') THEN TRY_CAST(coalesce(e->'machine'->>'ruleId', e->'machine'->>'id') AS BIGINT) END AS k,
           e->'machine'->>'name' AS name,
           (coalesce((e->>'action') = 'DELETE', false) OR coalesce((e->'machine'->>'isDeleted') = 'true', false)
            OR coalesce((e->'machine'->>'op') = 'delete', false)) AS tomb
    FROM routed
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name, fetch_id, customer_id, k
                                     ORDER BY change_id DESC NULLS LAST, pos DESC) AS rn
        FROM staged)
    WHERE rn = 1 AND action IS NOT NULL AND k IS NOT NULL AND (tomb OR name IS NOT NULL)
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, customer_id, k
                                 ORDER BY cycle_no DESC, pair_order DESC, page_no DESC, fetch_id DESC) AS last_any,
              row_number() OVER (PARTITION BY table_name, customer_id, k, tomb
                                 ORDER BY cycle_no DESC, pair_order DESC, page_no DESC, fetch_id DESC) AS last_kind
    FROM winners
)
SELECT v.table_name, v.customer_id, v.k AS rule_id, v.name, a.tomb AS is_deleted
FROM ordered v
JOIN ordered a ON a.table_name = v.table_name AND a.customer_id = v.customer_id AND a.k = v.k AND a.last_any = 1
WHERE NOT v.tomb AND v.last_kind = 1
