-- How far each pair's saved offset lags the highest head the registry ever listed for it.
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
pairs AS (SELECT customer_id, tenant_id FROM change_cursor UNION SELECT customer_id, tenant_id FROM feed_pages),
offsets AS (
    SELECT p.customer_id, p.tenant_id,
           greatest(coalesce(s.saved, 1), coalesce((SELECT max(m.moved_to) FROM moves m
                    WHERE m.customer_id = p.customer_id AND m.tenant_id = p.tenant_id), coalesce(s.saved, 1))) AS next_offset
    FROM pairs p LEFT JOIN saved s USING (customer_id, tenant_id)
),
last AS (SELECT customer_id, tenant_id, max(head) AS last_head FROM heads GROUP BY 1, 2)
SELECT o.customer_id, o.tenant_id, l.last_head, o.next_offset,
       CASE WHEN l.last_head IS NOT NULL THEN greatest(l.last_head + 1 - o.next_offset, 0) END AS backlog
FROM offsets o LEFT JOIN last l USING (customer_id, tenant_id)
