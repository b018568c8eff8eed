-- Per-customer tenant dimension from per-pair tenant snapshots in (cycle_no, fetched_at, pull_id) order,
-- each value stamped with the pull's customer.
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
