-- Registry heads below the pair's offset at the start of their cycle, with whether the cycle committed
-- the registry offset anyway (some pair moved, or at least 1,000 registry rows with both ids).
WITH pending AS (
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
    saved AS (SELECT customer_id, tenant_id, max(next_change_offset) AS saved FROM change_cursor GROUP BY 1, 2)
    SELECT h.cycle_no, h.customer_id, h.tenant_id, h.head,
           greatest(coalesce(s.saved, 1), coalesce((SELECT max(m.moved_to) FROM moves m
                     WHERE m.customer_id = h.customer_id AND m.tenant_id = h.tenant_id AND m.cycle_no < h.cycle_no),
                     coalesce(s.saved, 1))) AS from_offset,
           h.head >= greatest(coalesce(s.saved, 1), coalesce((SELECT max(m.moved_to) FROM moves m
                     WHERE m.customer_id = h.customer_id AND m.tenant_id = h.tenant_id AND m.cycle_no < h.cycle_no),
                     coalesce(s.saved, 1))) AS pull
    FROM heads h LEFT JOIN saved s USING (customer_id, tenant_id)
),
reg_rows AS (
    SELECT cycle_no, count(*) AS n FROM (
        SELECT cycle_no, unnest(json_extract(body, '$.entries[*]')) AS e FROM registry_pages)
    WHERE regexp_full_match(e->>'customerId', '[0-9]+') AND regexp_full_match(e->>'tenantId', '[0-9]+')
      AND TRY_CAST(e->>'customerId' AS BIGINT) IS NOT NULL AND TRY_CAST(e->>'tenantId' AS BIGINT) IS NOT NULL
    GROUP BY 1
),
moved AS (
    SELECT DISTINCT cycle_no FROM (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status IN (200, 410))
    WHERE status = 410 OR coalesce(TRY_CAST(json_extract_string(body, '$.nextOffset') AS BIGINT), start_offset) > start_offset
)
SELECT p.cycle_no, p.customer_id, p.tenant_id, p.head, p.from_offset,
       (p.cycle_no IN (SELECT cycle_no FROM moved)) OR coalesce(r.n, 0) >= 1000 AS cycle_commits
FROM pending p LEFT JOIN reg_rows r USING (cycle_no)
WHERE NOT p.pull
