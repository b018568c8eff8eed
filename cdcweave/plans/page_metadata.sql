-- Paging fields of every distinct status-200 page; a NULL body reads as {}.
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages WHERE status = 200),
meta AS (
    SELECT fetch_id, customer_id, tenant_id, start_offset,
           coalesce(TRY_CAST(json_extract_string(body, '$.nextOffset') AS BIGINT), start_offset) AS next_offset,
           coalesce(json_extract_string(body, '$.hasMore') = 'true', false) AS has_more,
           coalesce(CAST(json_array_length(body, '$.entries') AS INTEGER), 0) AS entries
    FROM pages
)
SELECT *, next_offset > start_offset AS progressed FROM meta
