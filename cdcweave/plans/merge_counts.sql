-- Real row transitions per stream table when every winner is applied in order (user starts from user_dim).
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
),
events AS (
    SELECT 'user' AS table_name, customer_id, user_id AS k, 0 AS src, NULL::BIGINT AS cycle_no, NULL::BIGINT AS pair_order,
           NULL::BIGINT AS page_no, NULL::BIGINT AS fetch_id, true AS stored, false AS tomb, name, is_deleted AS deleted_after
    FROM user_dim
    UNION ALL
    SELECT table_name, customer_id, k, 1, cycle_no, pair_order, page_no, fetch_id, false, tomb, name, tomb
    FROM winners WHERE reason IS NULL
),
replayed AS (
    SELECT *,
        coalesce(bool_or(stored OR NOT tomb) OVER before, false) AS prev_exists,
        last_value(CASE WHEN stored OR NOT tomb THEN name END IGNORE NULLS) OVER before AS prev_name,
        coalesce(lag(deleted_after) OVER w, false) AS prev_deleted
    FROM events
    WINDOW w AS (PARTITION BY table_name, customer_id, k ORDER BY src, cycle_no, pair_order, page_no, fetch_id),
           before AS (PARTITION BY table_name, customer_id, k ORDER BY src, cycle_no, pair_order, page_no, fetch_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
changes AS (
    SELECT *,
        CASE WHEN tomb THEN CASE WHEN prev_exists AND NOT prev_deleted THEN 'deleted' ELSE 'unchanged' END
             WHEN NOT prev_exists THEN 'inserted'
             WHEN prev_deleted THEN 'revived'
             WHEN prev_name IS DISTINCT FROM name THEN 'updated'
             ELSE 'unchanged' END AS change
    FROM replayed WHERE NOT stored
),
tables AS (SELECT * FROM (VALUES ('user'), ('workspace'), ('group'), ('llm_access_rule'), ('mcp_access_rule')) t(table_name)),
counts AS (
    SELECT table_name, count(*) FILTER (WHERE change = 'inserted') AS inserted,
           count(*) FILTER (WHERE change IN ('updated', 'revived')) AS updated,
           count(*) FILTER (WHERE change = 'deleted') AS deleted
    FROM changes GROUP BY 1
),
skipped AS (SELECT table_name, count(*) AS skipped FROM winners WHERE reason IS NOT NULL GROUP BY 1)
SELECT t.table_name, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       coalesce(deleted, 0) AS deleted, coalesce(skipped, 0) AS skipped
FROM tables t LEFT JOIN counts USING (table_name) LEFT JOIN skipped USING (table_name)
