-- Entry volume per pair over distinct pages, its share of all entries and its rank.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages),
counts AS (
    SELECT customer_id, tenant_id,
           sum(CASE WHEN status = 200 THEN coalesce(json_array_length(body, '$.entries'), 0) ELSE 0 END) AS entries,
           count(*) AS pages
    FROM pages GROUP BY 1, 2
)
SELECT customer_id, tenant_id, CAST(entries AS BIGINT) AS entries, pages,
       entries / sum(entries) OVER () AS share,
       row_number() OVER (ORDER BY entries DESC, customer_id, tenant_id) AS rank
FROM counts WHERE entries > 0
