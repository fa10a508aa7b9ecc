WITH counts AS (
    SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (record_created))) FROM fact_sales
    UNION ALL BY NAME SELECT 'dim_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS row_count, count(COLUMNS('_key|_name')) FROM dim_product
    UNION ALL BY NAME
    SELECT 'dim_segment' AS table_name, count(*) AS row_count, count(COLUMNS('_key|_name')) FROM dim_segment
    UNION ALL BY NAME
    SELECT 'dim_country' AS table_name, count(*) AS row_count, count(COLUMNS('_key|_name')) FROM dim_country
    UNION ALL BY NAME
    SELECT 'dim_discount_band' AS table_name, count(*) AS row_count, count(COLUMNS('_key|_name')) FROM dim_discount_band
)
SELECT table_name, column_name, row_count, row_count - present AS null_count, row_count = present AS passed
FROM counts UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
