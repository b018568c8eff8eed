-- Distinct non-NULL entity types of the distinct landed pages, with entry and page counts.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (SELECT fetch_id, unnest(json_extract(body, '$.entries[*]')) AS e FROM pages)
SELECT e->>'entityType' AS entity_type, count(*) AS entries, count(DISTINCT fetch_id) AS pages
FROM entries WHERE (e->>'entityType') IS NOT NULL GROUP BY 1
