-- Per customer and cycle: entries of distinct pages, malformed envelopes, poison winners of the five
-- stream tables, and the malformed rate.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, cycle_no, customer_id, generate_subscripts(ents, 1) - 1 AS pos, unnest(ents) AS e
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
),
ent AS (
    SELECT *, e->>'entityType' AS etype, e->'machine' AS m,
           CASE WHEN regexp_full_match(e->'machine'->>'ruleType', '-?[0-9]+')
                THEN TRY_CAST(e->'machine'->>'ruleType' AS INTEGER) END AS rt,
           CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id
    FROM entries
),
per AS (
    SELECT customer_id, cycle_no, count(*) AS entries,
           count(*) FILTER (WHERE change_id IS NULL OR etype IS NULL OR (e->>'action') IS NULL) AS malformed
    FROM ent GROUP BY 1, 2
),
routed AS (
    SELECT 'user' AS t, *, coalesce(m->>'userId', m->>'id') AS key_txt, coalesce(m->>'userName', m->>'email') AS name
    FROM ent WHERE etype = 'USER'
    UNION ALL SELECT 'workspace', *, coalesce(m->>'workspaceId', m->>'id'), coalesce(m->>'workspaceName', m->>'name')
    FROM ent WHERE etype = 'WORKSPACE'
    UNION ALL SELECT 'group', *, coalesce(m->>'userGroupId', m->>'groupId', m->>'id'), coalesce(m->>'groupName', m->>'name')
    FROM ent WHERE etype = 'USERGROUP'
    UNION ALL SELECT 'llm', *, coalesce(m->>'ruleId', m->>'id'), m->>'name' FROM ent WHERE etype = 'RULE' AND rt IN (0, 1)
    UNION ALL SELECT 'mcp', *, coalesce(m->>'ruleId', m->>'id'), m->>'name' FROM ent WHERE etype = 'RULE' AND rt IN (2, 3)
),
winners AS (
    SELECT * FROM (
        SELECT *, CASE WHEN regexp_full_match(key_txt, '[0-9]+') THEN TRY_CAST(key_txt AS BIGINT) END AS k,
               (coalesce((e->>'action') = 'DELETE', false) OR coalesce((m->>'isDeleted') = 'true', false)
                OR coalesce((m->>'op') = 'delete', false)) AS tomb,
               row_number() OVER (PARTITION BY t, fetch_id, customer_id,
                                  CASE WHEN regexp_full_match(key_txt, '[0-9]+') THEN TRY_CAST(key_txt AS BIGINT) END
                                  ORDER BY change_id DESC NULLS LAST, pos DESC) AS rn
        FROM routed)
    WHERE rn = 1
),
poison AS (
    SELECT customer_id, cycle_no, count(*) AS poison FROM winners
    WHERE (e->>'action') IS NULL OR k IS NULL OR (NOT tomb AND name IS NULL) GROUP BY 1, 2
)
SELECT p.customer_id, p.cycle_no, p.entries, p.malformed, coalesce(x.poison, 0) AS poison,
       p.malformed / p.entries AS malformed_rate
FROM per p LEFT JOIN poison x USING (customer_id, cycle_no)
