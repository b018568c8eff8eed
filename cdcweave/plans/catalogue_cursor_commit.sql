-- Per object type with a non-empty pull: the latest non-empty pull's fetch time minus 60 seconds.
SELECT object_type, max(fetched_at - INTERVAL 60 SECOND) AS next_updated_since
FROM catalogue_pulls
WHERE coalesce(len(json_keys(body)), 0) > 0
GROUP BY object_type
