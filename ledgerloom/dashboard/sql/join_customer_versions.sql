SELECT ledger.* REPLACE (
    if(version IS NULL, ledger.segment, history.segment) AS segment,
    if(version IS NULL, ledger.region, history.region) AS region,
    if(version IS NULL, ledger.country, history.country) AS country
), version
FROM posted_transactions AS ledger
LEFT JOIN (${customer_attribute_history}) AS history ON history.customer_id = ledger.customer_id
    AND date >= valid_from AND date < coalesce(valid_to, 'infinity')
