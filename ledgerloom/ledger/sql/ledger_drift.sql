WITH fields (is_newer, column_name, amount, label) AS (
    SELECT true, column_name, if(is_amount, amount, NULL),
        if(column_name = 'region', replace(text, 'Westrn Cape', 'Western Cape'), label)
    FROM (${readable_fields}) WHERE is_amount OR column_name IN ('segment', 'product_category', 'country', 'region')
    UNION ALL
    SELECT false, column_name, amount, NULL FROM posted_transactions
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (budget_amount, actual_amount, cost, revenue, claim_amount))
    UNION ALL
    SELECT false, column_name, NULL, label FROM posted_transactions
    UNPIVOT INCLUDE NULLS (label FOR column_name IN (segment, product_category, country, region))
),
bins AS (
    SELECT column_name,
        coalesce(label, if(abs(amount) < 1, 0, sign(amount) * 2 ** floor(log2(abs(amount))))::BIGINT::VARCHAR) AS bin,
        count(*) FILTER (NOT is_newer) + 0.5 AS older, count(*) FILTER (is_newer) + 0.5 AS newer
    FROM fields GROUP BY 1, 2
),
terms AS (
    SELECT *, older / sum(older) OVER whole AS older_share, newer / sum(newer) OVER whole AS newer_share,
        (newer_share - older_share) * ln(newer_share / older_share) AS term
    FROM bins WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, count(*) AS bins, sum(term) AS stability_index,
    first(bin ORDER BY round(term, 12) DESC, bin NULLS FIRST) AS most_shifted_bin
FROM terms
GROUP BY column_name
