-- with: _payments
SELECT line_id, payment_id, least(a, b) AS u, greatest(a, b) AS v, message
FROM (
    SELECT line_id,
           CASE WHEN json_type(v, '$.payment_id') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(v, '$.payment_id') AS BIGINT) END AS payment_id,
           json_extract_string(v, '$.message') AS message,
           CASE WHEN regexp_full_match(from_id_text, '-?[0-9]+') THEN TRY_CAST(from_id_text AS BIGINT) END AS a,
           CASE WHEN regexp_full_match(to_id_text, '-?[0-9]+') THEN TRY_CAST(to_id_text AS BIGINT) END AS b
    FROM judged_fields WHERE v IS NOT NULL
)
WHERE a IS NOT NULL AND b IS NOT NULL
