-- Per registry cycle: the catalogue requests the revision gate and the known pairs call for, against
-- the landed global and tenant pulls.
WITH gate AS (
    WITH per_page AS (
        SELECT cycle_no, start_offset,
               TRY_CAST(json_extract_string(body, '$.globalCatalog.schemaRevision') AS BIGINT) AS rev
        FROM registry_pages
    ),
    per_cycle AS (
        SELECT c.cycle_no,
               (SELECT p.rev FROM per_page p WHERE p.cycle_no = c.cycle_no AND p.rev IS NOT NULL
                ORDER BY p.start_offset DESC LIMIT 1) AS revision
        FROM (SELECT DISTINCT cycle_no FROM registry_pages) c
    ),
    with_before AS (
        SELECT cycle_no, revision,
               (SELECT b.revision FROM per_cycle b WHERE b.cycle_no < a.cycle_no AND b.revision IS NOT NULL
                ORDER BY b.cycle_no DESC LIMIT 1) AS stored_before
        FROM per_cycle a
    )
    SELECT cycle_no, revision, stored_before,
           (revision IS NULL OR stored_before IS NULL OR revision <> stored_before) AS gate_open
    FROM with_before
),
known AS (
    WITH heads AS (
        SELECT cycle_no, customer_id, tenant_id, max(last_change_id) AS head, min(seq) AS pair_order, count(*) AS n
        FROM (
            SELECT r.cycle_no,
                   CASE WHEN regexp_full_match(e->>'seq', '[0-9]+') THEN TRY_CAST(e->>'seq' AS BIGINT) END AS seq,
                   CASE WHEN regexp_full_match(e->>'customerId', '[0-9]+') THEN TRY_CAST(e->>'customerId' AS BIGINT) END AS customer_id,
                   CASE WHEN regexp_full_match(e->>'tenantId', '[0-9]+') THEN TRY_CAST(e->>'tenantId' AS BIGINT) END AS tenant_id,
                   coalesce(CASE WHEN regexp_full_match(e->>'lastChangeId', '[0-9]+') THEN TRY_CAST(e->>'lastChangeId' AS BIGINT) END, 0) AS last_change_id
            FROM (SELECT cycle_no, unnest(json_extract(body, '$.entries[*]')) AS e FROM registry_pages) r)
        WHERE customer_id IS NOT NULL AND tenant_id IS NOT NULL
        GROUP BY 1, 2, 3
    ),
    pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status IN (200, 410)),
    moves AS (
        SELECT p.fetch_id, p.cycle_no, p.customer_id, p.tenant_id, p.pair_order, p.page_no, p.start_offset, p.status,
               CASE WHEN p.status = 200
                    THEN coalesce(TRY_CAST(json_extract_string(p.body, '$.nextOffset') AS BIGINT), p.start_offset)
                    ELSE h.head + 1 END AS moved_to,
               p.status = 410 OR (p.status = 200 AND coalesce(TRY_CAST(json_extract_string(p.body, '$.nextOffset') AS BIGINT),
                                                             p.start_offset) > p.start_offset) AS progressed
        FROM pages p LEFT JOIN heads h USING (cycle_no, customer_id, tenant_id)
    ),
    saved AS (SELECT customer_id, tenant_id, max(next_change_offset) AS saved FROM change_cursor GROUP BY 1, 2),
    since AS (
        SELECT customer_id, tenant_id, min(c) AS since FROM (
            SELECT customer_id, tenant_id, -9223372036854775807 AS c FROM change_cursor
            UNION ALL SELECT customer_id, tenant_id, cycle_no FROM moves WHERE progressed)
        GROUP BY 1, 2
    ),
    cycles AS (SELECT DISTINCT cycle_no FROM feed_pages)
    SELECT c.cycle_no, s.customer_id, s.tenant_id,
           row_number() OVER (PARTITION BY c.cycle_no ORDER BY s.customer_id, s.tenant_id) AS rank
    FROM cycles c JOIN since s ON s.since <= c.cycle_no
),
pulled AS (SELECT DISTINCT cycle_no, customer_id, tenant_id FROM tenant_pulls),
pairs AS (
    SELECT coalesce(k.cycle_no, p.cycle_no) AS cycle_no, k.cycle_no IS NOT NULL AS is_known,
           p.cycle_no IS NOT NULL AS is_pulled
    FROM known k FULL OUTER JOIN pulled p
      ON p.cycle_no = k.cycle_no AND p.customer_id = k.customer_id AND p.tenant_id = k.tenant_id
),
per_pairs AS (
    SELECT cycle_no, count(*) FILTER (WHERE is_known) AS tenant_expected,
           count(*) FILTER (WHERE is_pulled) AS tenant_landed,
           count(*) FILTER (WHERE is_known AND NOT is_pulled) AS missing_tenants,
           count(*) FILTER (WHERE is_pulled AND NOT is_known) AS unexpected_tenants
    FROM pairs GROUP BY 1
),
landed AS (SELECT cycle_no, count(*) AS global_landed FROM catalogue_pulls GROUP BY 1)
SELECT g.cycle_no, g.gate_open, CAST(CASE WHEN g.gate_open THEN 4 ELSE 0 END AS BIGINT) AS global_expected,
       coalesce(l.global_landed, 0) AS global_landed, coalesce(t.tenant_expected, 0) AS tenant_expected,
       coalesce(t.tenant_landed, 0) AS tenant_landed, coalesce(t.missing_tenants, 0) AS missing_tenants,
       coalesce(t.unexpected_tenants, 0) AS unexpected_tenants
FROM gate g LEFT JOIN landed l USING (cycle_no) LEFT JOIN per_pairs t USING (cycle_no)
