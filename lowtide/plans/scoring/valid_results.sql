WITH documents AS (
    SELECT DISTINCT line_id, batch_name, written_at, if(json_valid(payload), payload, NULL) AS doc
    FROM scoring_lines
    WHERE contains(file_name, 'results')
)
SELECT
    line_id,
    batch_name,
    written_at,
    try_cast(doc ->> '$.instance[0]' AS BIGINT) AS account_id,
    try_cast(doc ->> '$.prediction.probability_negative' AS DOUBLE) AS probability_negative,
    try_cast(doc ->> '$.prediction.probability_positive' AS DOUBLE) AS probability_positive
FROM documents
WHERE account_id IS NOT NULL
    AND regexp_full_match(doc ->> '$.instance[0]', '[0-9]+')
    AND json_type(doc, '$.prediction.probability_negative') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(doc, '$.prediction.probability_positive') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
