WITH members (table_name, member_key, name, category) AS (
    SELECT 'dim_product', product_key, product_name, product_category FROM dim_product
    UNION ALL SELECT 'dim_segment', segment_key, segment_name, NULL FROM dim_segment
    UNION ALL SELECT 'dim_country', country_key, country_name, NULL FROM dim_country
),
sales (table_name, member_key, net_sales) AS (
    SELECT 'dim_product', product_key, net_sales FROM fact_sales
    UNION ALL SELECT 'dim_segment', segment_key, net_sales FROM fact_sales
    UNION ALL SELECT 'dim_country', country_key, net_sales FROM fact_sales
),
grouped AS (
    SELECT *, if(name IS NULL, member_key, min(member_key) OVER alike) AS surviving_key
    FROM members
    WINDOW alike AS (PARTITION BY table_name, lower(strip_accents(name)), category)
)
SELECT table_name, surviving_key AS member_key, min_by(name, grouped.member_key) AS name,
    count(DISTINCT grouped.member_key) - 1 AS merged_members, count(sales.member_key) AS fact_rows,
    coalesce(sum(net_sales), 0) AS net_sales
FROM grouped LEFT JOIN sales USING (table_name, member_key)
GROUP BY table_name, surviving_key
