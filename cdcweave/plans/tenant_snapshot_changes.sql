-- Each tenant insert, rename, deletion and revival seen while replaying per-pair snapshots.
WITH vals AS (
    SELECT pull_id, cycle_no, fetched_at, customer_id, generate_subscripts(vs, 1) - 1 AS pos, unnest(vs) AS v
    FROM (SELECT *, json_extract(body, '$.*') AS vs FROM tenant_pulls)
),
staged AS (
    SELECT pull_id, cycle_no, fetched_at, customer_id, pos,
           CASE WHEN regexp_full_match(v->>'tenantId', '[0-9]+') THEN TRY_CAST(v->>'tenantId' AS BIGINT) END AS k,
           v->>'name' AS name, coalesce((v->>'isDeleted') = 'true', false) AS tomb
    FROM vals
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pull_id, customer_id, k ORDER BY pos DESC) AS rn
        FROM staged WHERE k IS NOT NULL)
    WHERE rn = 1 AND (tomb OR name IS NOT NULL)
),
replayed AS (
    SELECT *,
        coalesce(bool_or(NOT tomb) OVER before, false) AS prev_exists,
        last_value(CASE WHEN NOT tomb THEN name END IGNORE NULLS) OVER before AS prev_name,
        coalesce(lag(tomb) OVER w, false) AS prev_deleted
    FROM winners
    WINDOW w AS (PARTITION BY customer_id, k ORDER BY cycle_no, fetched_at, pull_id),
           before AS (PARTITION BY customer_id, k ORDER BY cycle_no, fetched_at, pull_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
labelled AS (
    SELECT *,
        CASE WHEN tomb THEN CASE WHEN prev_exists AND NOT prev_deleted THEN 'deleted' END
             WHEN NOT prev_exists THEN 'inserted'
             WHEN prev_deleted THEN 'revived'
             WHEN prev_name IS DISTINCT FROM name THEN 'renamed' END AS change
    FROM replayed
)
SELECT pull_id, cycle_no, customer_id, k AS tenant_id, change, CASE WHEN tomb THEN prev_name ELSE name END AS name
FROM labelled WHERE change IS NOT NULL
