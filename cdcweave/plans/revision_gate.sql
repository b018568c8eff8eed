-- Per registry cycle: announced revision, the revision stored before it, and whether the gate opens.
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
