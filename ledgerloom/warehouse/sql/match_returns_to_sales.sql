WITH RECURSIVE entries AS (
    SELECT DISTINCT sales_key, date_key, units_sold < 0 AS is_return, {
        product_key: product_key, segment_key: segment_key, country_key: country_key,
        units: abs(units_sold), amount: if(units_sold < 0, -net_sales, net_sales)
    } AS terms
    FROM fact_sales WHERE units_sold <> 0
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY terms ORDER BY date_key NULLS FIRST, is_return, sales_key NULLS FIRST) AS place
    FROM entries QUALIFY bool_or(is_return) OVER (PARTITION BY terms)
),
-- Replays each group in time, with a queue of its open sales.
replay(terms, place, open_sales, taken) AS (
    SELECT DISTINCT terms, 0::BIGINT, []::BIGINT[], NULL::BIGINT FROM numbered
    UNION ALL
    SELECT entry.terms, entry.place, if(is_return, open_sales[2:], list_append(open_sales, entry.place)), open_sales[1]
    FROM replay JOIN numbered AS entry ON entry.terms IS NOT DISTINCT FROM replay.terms AND entry.place = replay.place + 1
)
SELECT unnest(back.terms), back.sales_key AS return_key, back.date_key AS return_date_key,
    sale.sales_key AS sale_key, sale.date_key AS sale_date_key, taken IS NOT NULL AS matched
FROM numbered AS back
JOIN replay ON replay.terms IS NOT DISTINCT FROM back.terms AND replay.place = back.place
LEFT JOIN numbered AS sale ON sale.terms IS NOT DISTINCT FROM back.terms AND sale.place = taken
WHERE back.is_return
