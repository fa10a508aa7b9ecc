WITH counts AS (SELECT column_name, raw_value, text, stripped, count(*) AS n FROM (${raw_fields}) GROUP BY ALL)
SELECT column_name,
    coalesce(sum(n) FILTER (raw_value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (raw_value IS NOT NULL AND text IS NULL), 0)::BIGINT AS token_count,
    coalesce(sum(n) FILTER (text IS NOT NULL), 0)::BIGINT AS present_count,
    count(text) AS distinct_count,
    coalesce(sum(n) FILTER (text <> stripped), 0)::BIGINT AS padded_count,
    max(length(text))::INTEGER AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_transactions) WHERE column_name <> 'line_no')
LEFT JOIN counts USING (column_name)
GROUP BY column_name
