-- Winning events of the five stream tables that cannot be merged, with the reason.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, cycle_no, pair_order, page_no, customer_id, generate_subscripts(ents, 1) - 1 AS pos,
           unnest(ents) AS e
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
),
ent AS (
    SELECT *, e->>'entityType' AS etype, e->'machine' AS m,
           CASE WHEN regexp_full_match(e->'machine'->>'ruleType', '-?[0-9]+')
                THEN TRY_CAST(e->'machine'->>'ruleType' AS INTEGER) END AS rt
    FROM entries
),
routed AS (
    SELECT 'user' AS table_name, *, coalesce(m->>'userId', m->>'id') AS key_txt,
           coalesce(m->>'userName', m->>'email') AS name FROM ent WHERE etype = 'USER'
    UNION ALL
    SELECT 'workspace', *, coalesce(m->>'workspaceId', m->>'id'), coalesce(m->>'workspaceName', m->>'name')
    FROM ent WHERE etype = 'WORKSPACE'
    UNION ALL
    SELECT 'group', *, coalesce(m->>'userGroupId', m->>'groupId', m->>'id'), coalesce(m->>'groupName', m->>'name')
    FROM ent WHERE etype = 'USERGROUP'
    UNION ALL
    SELECT 'llm_access_rule', *, coalesce(m->>'ruleId', m->>'id'), m->>'name' FROM ent WHERE etype = 'RULE' AND rt IN (0, 1)
    UNION ALL
    SELECT 'mcp_access_rule', *, coalesce(m->>'ruleId', m->>'id'), m->>'name' FROM ent WHERE etype = 'RULE' AND rt IN (2, 3)
),
staged AS (
    SELECT table_name, fetch_id, cycle_no, pair_order, page_no, customer_id, CAST(pos AS INTEGER) AS position,
           CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id,
           e->>'action' AS action,
           CASE WHEN regexp_full_match(key_txt, '[0-9]+') THEN TRY_CAST(key_txt AS BIGINT) END AS k,
           name,
           (coalesce((e->>'action') = 'DELETE', false) OR coalesce((m->>'isDeleted') = 'true', false)
            OR coalesce((m->>'op') = 'delete', false)) AS tomb
    FROM routed
),
winners AS (
    SELECT *,
           CASE WHEN action IS NULL THEN 'null_action' WHEN k IS NULL THEN 'null_key'
                WHEN NOT tomb AND name IS NULL THEN 'null_column' END AS reason
    FROM (SELECT *, row_number() OVER (PARTITION BY table_name, fetch_id, customer_id, k
                                       ORDER BY change_id DESC NULLS LAST, position DESC) AS rn FROM staged)
    WHERE rn = 1
)
SELECT table_name, fetch_id, position, customer_id, k AS entity_key, reason FROM winners WHERE reason IS NOT NULL
