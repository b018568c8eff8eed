-- Per catalogue pull: the cursor its type stood at just before it, and whether the pull asked for it.
WITH pulls AS (
    SELECT *, CASE WHEN coalesce(len(json_keys(body)), 0) > 0 THEN fetched_at - INTERVAL 60 SECOND END AS moved,
           CASE WHEN regexp_full_match(updated_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(updated_since AS TIMESTAMPTZ) END AS sent
    FROM catalogue_pulls
),
expected AS (
    SELECT *, max(moved) OVER (PARTITION BY object_type ORDER BY cycle_no, fetched_at, pull_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expected_since
    FROM pulls
)
SELECT pull_id, object_type, expected_since,
       coalesce(sent = expected_since, false) OR (sent IS NULL AND expected_since IS NULL) AS matches
FROM expected
