WITH days AS (
    SELECT DISTINCT ON (customer_id, date) customer_id, date, segment, region, country
    FROM posted_transactions WHERE customer_id <> 'ANONYMOUS' ORDER BY line_no DESC
),
starts AS (
    SELECT * FROM days
    QUALIFY [segment, region, country]
        IS DISTINCT FROM lag([segment, region, country]) OVER (PARTITION BY customer_id ORDER BY date)
),
versions AS (
    SELECT customer_id, (row_number() OVER timeline)::INTEGER AS version, segment, region, country,
        date AS valid_from, lead(date) OVER timeline AS valid_to
    FROM starts WINDOW timeline AS (PARTITION BY customer_id ORDER BY date)
)
SELECT versions.*, count(*) AS transactions
FROM versions
JOIN posted_transactions AS ledger ON ledger.customer_id = versions.customer_id
    AND date >= valid_from AND date < coalesce(valid_to, 'infinity')
GROUP BY ALL
