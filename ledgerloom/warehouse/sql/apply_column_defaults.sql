WITH sales AS (
    SELECT DISTINCT *,
        discounts IS NULL AND coalesce(list_contains(omitted, 'discounts'), false) AS no_discounts,
        record_created IS NULL AND coalesce(list_contains(omitted, 'record_created'), false) AS no_time
    FROM sales_feed
)
SELECT feed_id, if(no_discounts, 0, discounts) AS discounts,
    if(no_time, TIMESTAMP '2025-07-01', record_created) AS record_created,
    no_discounts::INTEGER + no_time::INTEGER AS defaults_applied
FROM sales
