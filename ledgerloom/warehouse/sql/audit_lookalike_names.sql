WITH members (table_name, member_key, name, fact_rows) AS (
    SELECT 'dim_product', product_key, product_name,
        (SELECT count(*) FROM fact_sales WHERE product_key = member.product_key)
    FROM dim_product AS member
    UNION ALL
    SELECT 'dim_segment', segment_key, segment_name,
        (SELECT count(*) FROM fact_sales WHERE segment_key = member.segment_key)
    FROM dim_segment AS member
    UNION ALL
    SELECT 'dim_country', country_key, country_name,
        (SELECT count(*) FROM fact_sales WHERE country_key = member.country_key)
    FROM dim_country AS member
)
SELECT table_name, member_key, name, min(member_key) OVER alike AS group_key, count(*) OVER alike AS group_size,
    count(DISTINCT name) OVER alike AS spellings, fact_rows
FROM members
WHERE name IS NOT NULL
WINDOW alike AS (PARTITION BY table_name, lower(strip_accents(name)))
QUALIFY group_size > 1
