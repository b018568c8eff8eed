-- User keys written by at least two tenants of one customer, over the distinct pages' USER entries.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, customer_id, tenant_id, unnest(json_extract(body, '$.entries[*]')) AS e FROM pages
),
staged AS (
    SELECT customer_id, tenant_id,
           CASE WHEN regexp_full_match(coalesce(e->'machine'->>'userId', e->'machine'->>'id'), '[0-9]+')
                THEN TRY_CAST(coalesce(e->'machine'->>'userId', e->'machine'->>'id') AS BIGINT) END AS user_id
    FROM entries WHERE (e->>'entityType') = 'USER'
)
SELECT customer_id, user_id, count(DISTINCT tenant_id) AS tenants, count(*) AS entries
FROM staged WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT tenant_id) >= 2
