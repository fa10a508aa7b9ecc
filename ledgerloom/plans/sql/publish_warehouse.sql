WITH ${published_rows},
counts (table_name, input_rows, repeated_rows, published_rows, net_sales) AS (
    SELECT 'fact_sales', count(*), count(*) - (SELECT count(*) FROM different_sales), (SELECT count(*) FROM published),
        (SELECT coalesce(sum(net_sales), 0) FROM published)
    FROM fact_sales
    UNION ALL SELECT 'dim_date', count(*), 0, count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_product', count(*), 0, (SELECT count(*) FROM products), NULL FROM dim_product
    UNION ALL SELECT 'dim_segment', count(*), 0, (SELECT count(*) FROM segments), NULL FROM dim_segment
    UNION ALL SELECT 'dim_country', count(*), 0, (SELECT count(*) FROM countries), NULL FROM dim_country
    UNION ALL SELECT 'dim_discount_band', count(*), 0, (SELECT count(*) FROM bands), NULL FROM dim_discount_band
)
SELECT table_name, input_rows, repeated_rows, input_rows - repeated_rows - published_rows AS rejected_rows,
    published_rows, net_sales
FROM counts
