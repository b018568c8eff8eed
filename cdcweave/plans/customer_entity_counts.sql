-- Live and deleted rows per customer in every per-customer dimension.
WITH users AS (
    WITH pages AS (
        SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL
    ),
    entries AS (
        SELECT fetch_id, cycle_no, pair_order, page_no, customer_id,
               generate_subscripts(ents, 1) - 1 AS pos, unnest(ents) AS entry
        FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
    ),
    staged AS (
        SELECT fetch_id, cycle_no, pair_order, page_no, customer_id, pos,
               CASE WHEN regexp_full_match(entry->>'id', '[0-9]+') THEN TRY_CAST(entry->>'id' AS BIGINT) END AS change_id,
               entry->>'action' AS action,
               CASE WHEN regexp_full_match(coalesce(entry->'machine'->>'userId', entry->'machine'->>'id'), '[0-9]+')
                    THEN TRY_CAST(coalesce(entry->'machine'->>'userId', entry->'machine'->>'id') AS BIGINT) END AS user_id,
               coalesce(entry->'machine'->>'userName', entry->'machine'->>'email') AS name,
               (coalesce((entry->>'action') = 'DELETE', false)
                OR coalesce((entry->'machine'->>'isDeleted') = 'true', false)
                OR coalesce((entry->'machine'->>'op') = 'delete', false)) AS tomb
        FROM entries WHERE (entry->>'entityType') = 'USER'
    ),
    winners AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY fetch_id, customer_id, user_id
                                         ORDER BY change_id DESC NULLS LAST, pos DESC) AS rn
            FROM staged)
        WHERE rn = 1 AND action IS NOT NULL AND user_id IS NOT NULL AND (tomb OR name IS NOT NULL)
    ),
    events AS (
        SELECT customer_id, user_id, 0 AS src, NULL::BIGINT AS cycle_no, NULL::BIGINT AS pair_order,
               NULL::BIGINT AS page_no, NULL::BIGINT AS fetch_id, false AS tomb, true AS stored, name,
               is_deleted AS deleted_after
        FROM user_dim
        UNION ALL
        SELECT customer_id, user_id, 1, cycle_no, pair_order, page_no, fetch_id, tomb, false, name, tomb
        FROM winners
    ),
    ordered AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id, user_id
                                     ORDER BY src DESC, cycle_no DESC, pair_order DESC, page_no DESC, fetch_id DESC) AS last_any,
                  row_number() OVER (PARTITION BY customer_id, user_id, (stored OR NOT tomb)
                                     ORDER BY src DESC, cycle_no DESC, pair_order DESC, page_no DESC, fetch_id DESC) AS last_val
        FROM events
    )
    SELECT v.customer_id, v.user_id, v.name, a.deleted_after AS is_deleted
    FROM ordered v
    JOIN ordered a ON a.customer_id = v.customer_id AND a.user_id = v.user_id AND a.last_any = 1
    WHERE (v.stored OR NOT v.tomb) AND v.last_val = 1
),
workspaces AS (
    WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
    entries AS (
        SELECT fetch_id, cycle_no, pair_order, page_no, customer_id, generate_subscripts(ents, 1) - 1 AS pos, unnest(ents) AS e
        FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
    ),
    routed AS (
        SELECT 'workspace' AS table_name, * FROM entries WHERE (e->>'entityType') = 'WORKSPACE'
    ),
    staged AS (
        SELECT table_name, fetch_id, cycle_no, pair_order, page_no, customer_id, pos,
               CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id,
               e->>'action' AS action,
               CASE WHEN regexp_full_match(coalesce(e->'machine'->>'workspaceId', e->'machine'->>'id'), '[0-9]+') THEN TRY_CAST(coalesce(e->'machine'->>'workspaceId', e->'machine'->>'id') AS BIGINT) END AS k,
               coalesce(e->'machine'->>'workspaceName', e->'machine'->>'name') AS name,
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
    SELECT v.customer_id, v.k AS workspace_id, v.name, a.tomb AS is_deleted
    FROM ordered v
    JOIN ordered a ON a.table_name = v.table_name AND a.customer_id = v.customer_id AND a.k = v.k AND a.last_any = 1
    WHERE NOT v.tomb AND v.last_kind = 1
),
groups AS (
    WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
    entries AS (
        SELECT fetch_id, cycle_no, pair_order, page_no, customer_id, generate_subscripts(ents, 1) - 1 AS pos, unnest(ents) AS e
        FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
    ),
    routed AS (
        SELECT 'group' AS table_name, * FROM entries WHERE (e->>'entityType') = 'USERGROUP'
    ),
    staged AS (
        SELECT table_name, fetch_id, cycle_no, pair_order, page_no, customer_id, pos,
               CASE WHEN regexp_full_match(e->>'id', '[0-9]+') THEN TRY_CAST(e->>'id' AS BIGINT) END AS change_id,
               e->>'action' AS action,
               CASE WHEN regexp_full_match(coalesce(e->'machine'->>'userGroupId', e->'machine'->>'groupId', e->'machine'->>'id'), '[0-9]+') THEN TRY_CAST(coalesce(e->'machine'->>'userGroupId', e->'machine'->>'groupId', e->'machine'->>'id') AS BIGINT) END AS k,
               coalesce(e->'machine'->>'groupName', e->'machine'->>'name') AS name,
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
    SELECT v.customer_id, v.k AS group_id, v.name, a.tomb AS is_deleted
    FROM ordered v
    JOIN ordered a ON a.table_name = v.table_name AND a.customer_id = v.customer_id AND a.k = v.k AND a.last_any = 1
    WHERE NOT v.tomb AND v.last_kind = 1
),
rules AS (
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
),
tenants AS (
    WITH vals AS (
        SELECT pull_id, cycle_no, fetched_at, customer_id, generate_subscripts(vs, 1) - 1 AS pos, unnest(vs) AS v
        FROM (SELECT *, json_extract(body, '$.*') AS vs FROM tenant_pulls)
    ),
    staged AS (
        SELECT pull_id, cycle_no, fetched_at, customer_id, pos,
               CASE WHEN regexp_full_match(v->>'tenantId', '[0-9]+') THEN TRY_CAST(v->>'tenantId' AS BIGINT) END AS k,
               v->>'name' AS name,
               coalesce((v->>'isDeleted') = 'true', false) AS tomb
        FROM vals
    ),
    winners AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY pull_id, customer_id, k ORDER BY pos DESC) AS rn
            FROM staged WHERE k IS NOT NULL)
        WHERE rn = 1 AND (tomb OR name IS NOT NULL)
    ),
    ordered AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id, k ORDER BY cycle_no DESC, fetched_at DESC, pull_id DESC) AS last_any,
                  row_number() OVER (PARTITION BY customer_id, k, tomb ORDER BY cycle_no DESC, fetched_at DESC, pull_id DESC) AS last_kind
        FROM winners
    )
    SELECT v.customer_id, v.k AS tenant_id, v.name, a.tomb AS is_deleted
    FROM ordered v JOIN ordered a ON a.customer_id = v.customer_id AND a.k = v.k AND a.last_any = 1
    WHERE NOT v.tomb AND v.last_kind = 1
)
SELECT customer_id, table_name, count(*) FILTER (WHERE NOT is_deleted) AS live,
       count(*) FILTER (WHERE is_deleted) AS deleted
FROM (SELECT customer_id, 'user' AS table_name, is_deleted FROM users
      UNION ALL SELECT customer_id, 'workspace', is_deleted FROM workspaces
      UNION ALL SELECT customer_id, 'group', is_deleted FROM groups
      UNION ALL SELECT customer_id, table_name, is_deleted FROM rules
      UNION ALL SELECT customer_id, 'tenant', is_deleted FROM tenants)
GROUP BY 1, 2
