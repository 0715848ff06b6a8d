-- with: _payments
SELECT username, arg_max(struct_pack(name, message), ord).name AS name,
       arg_max(struct_pack(name, message), ord).message AS message
FROM (
    SELECT json_extract_string(actor, '$.username') AS username, json_extract_string(actor, '$.name') AS name,
           json_extract_string(v, '$.message') AS message,
           [coalesce(CASE WHEN json_type(v, '$.payment_id') IN ('UBIGINT', 'BIGINT')
                          THEN TRY_CAST(json_extract_string(v, '$.payment_id') AS BIGINT) END,
                     -9223372036854775808), line_id] AS ord
    FROM judged_parts WHERE json_type(actor) = 'OBJECT'
) WHERE username IS NOT NULL GROUP BY username
