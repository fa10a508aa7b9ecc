WITH waits AS (
    SELECT segment, claim_flag = 1 AS claimed, (
        SELECT min(later.date - policy.date) FROM posted_transactions AS later
        WHERE later.customer_id = policy.customer_id AND later.churn_flag = 1
            AND later.date - policy.date BETWEEN 1 AND 90
    ) AS wait
    FROM posted_transactions AS policy
    WHERE product_category = 'Insurance' AND customer_id <> 'ANONYMOUS'
        AND date <= (SELECT max(date) FROM posted_transactions) - 90
)
SELECT segment, claimed, count(*) AS transactions, count(wait) AS followed_by_churn,
    count(wait) / count(*) AS churn_share, avg(wait) AS mean_days_to_churn
FROM waits
GROUP BY 1, 2
