WITH regions AS (
    SELECT region, list((abs(actual_amount)::DECIMAL(38, 2) * 100)::HUGEINT::VARCHAR) AS cents
    FROM posted_transactions WHERE actual_amount <> 0 GROUP BY region
),
digits AS (
    SELECT region, digit, len(cents) AS amounts,
        len([text FOR text IN cents IF text[1] = digit::VARCHAR]) / len(cents) - log10(1 + 1 / digit) AS excess
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM regions)
)
SELECT region, amounts, avg(abs(excess)) AS mean_deviation, arg_max(digit, excess)::INTEGER AS most_overused_digit,
    max(excess) AS excess_share
FROM digits
GROUP BY ALL
