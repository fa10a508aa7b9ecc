-- One row per field of the raw ledger, read in every way that some column needs.
WITH fields AS (
    SELECT line_no, column_name, raw_value,
        CASE WHEN raw_value NOT IN (${missing_tokens}) THEN raw_value END AS text,
        regexp_replace(text, '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g') AS stripped,
        regexp_replace(
            replace(replace(replace(text, 'NA ', ''), ' ', ''), ',', '.'),
            '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g'
        ) AS digits
    FROM raw_transactions UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
)
SELECT line_no, column_name, raw_value, text, stripped,
    CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(digits AS DOUBLE)) THEN TRY_CAST(digits AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(trunc(TRY_CAST(stripped AS DOUBLE)) AS INTEGER) END AS whole_number,
    coalesce(whole_number, CASE lower(text) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END) AS flag,
    CASE WHEN regexp_full_match(text, '\d{4}-\d{1,2}-\d{1,2}') AND text NOT LIKE '0000%'
        THEN TRY_CAST(text AS DATE) END AS day,
    CASE WHEN column_name IN ('segment', 'product_category', 'country') AND text IS NOT NULL THEN coalesce(
        array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(stripped, '\pL+|\PL')], ''), ''
    ) END AS label,
    column_name IN ('budget_amount', 'actual_amount', 'cost', 'revenue', 'claim_amount') AS is_amount
FROM fields
