-- Top-level machine-payload fields per entity type over distinct pages, with the share of object payloads.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200 AND body IS NOT NULL),
entries AS (
    SELECT fetch_id, generate_subscripts(ents, 1) - 1 AS pos, unnest(ents) AS e
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS ents FROM pages)
),
objects AS (
    SELECT fetch_id, pos, e->>'entityType' AS entity_type, json_keys(e->'machine') AS keys
    FROM entries WHERE (e->>'entityType') IS NOT NULL AND json_type(e->'machine') = 'OBJECT'
),
per_type AS (SELECT entity_type, count(*) AS type_rows FROM objects GROUP BY 1),
fields AS (SELECT DISTINCT fetch_id, pos, entity_type, unnest(keys) AS field FROM objects)
SELECT f.entity_type, f.field, count(*) AS with_field, count(*) / any_value(t.type_rows) AS share
FROM fields f JOIN per_type t USING (entity_type) GROUP BY 1, 2
