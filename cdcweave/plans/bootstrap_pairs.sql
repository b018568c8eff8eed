-- Pairs with feed pages but no saved offset, with their first cycle and first requested offset.
WITH firsts AS (
    SELECT customer_id, tenant_id, cycle_no, start_offset,
           row_number() OVER (PARTITION BY customer_id, tenant_id ORDER BY cycle_no, page_no, fetch_id) AS rn
    FROM feed_pages f
    WHERE NOT EXISTS (SELECT 1 FROM change_cursor c WHERE c.customer_id = f.customer_id AND c.tenant_id = f.tenant_id)
)
SELECT customer_id, tenant_id, cycle_no AS first_cycle, start_offset AS first_offset, start_offset = 1 AS from_one
FROM firsts WHERE rn = 1
