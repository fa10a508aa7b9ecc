-- Positions are cents times 400, which makes every point a whole number.
WITH stretches AS (
    SELECT line_no, year(date)::INTEGER AS year, transaction_id, actual_amount,
        (abs(actual_amount)::DECIMAL(38, 2) * 40000)::HUGEINT AS weight,
        sum(weight) OVER (PARTITION BY year ORDER BY line_no) AS until
    FROM posted_transactions
    WHERE actual_amount <> 0
),
points AS (SELECT year, unnest(range(1, 400, 2)) * (sum(weight) // 400) AS point FROM stretches GROUP BY year)
SELECT line_no, stretches.year, transaction_id, actual_amount, count(*)::INTEGER AS hits
FROM stretches JOIN points ON points.year = stretches.year AND point > until - weight AND point <= until
GROUP BY ALL
