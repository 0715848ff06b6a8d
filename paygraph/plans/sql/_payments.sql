-- Shared steps: judge every archive line, then keep the strict payments.
-- Fragment of a WITH list; "$.x" paths follow the JSON record layout.
judged_text AS (
    SELECT line_id, archive_month, value,
           CASE WHEN json_valid(value) THEN
               CASE WHEN json_type(json(value)) = 'OBJECT' THEN json(value) END
           END AS v
    FROM payment_archive
),
judged_parts AS (
    SELECT line_id, archive_month, value, v,
           json_extract(v, '$.actor') AS actor,
           json_extract(v, '$.transactions[0].target') AS target
    FROM judged_text
),
judged_fields AS (
    SELECT *,
           CASE WHEN json_type(actor, '$.id') <> 'NULL' THEN json_extract_string(actor, '$.id') END AS from_id_text,
           CASE WHEN json_type(target, '$.id') <> 'NULL' THEN json_extract_string(target, '$.id') END AS to_id_text,
           json_type(v, '$.message') IS NULL
             OR json_type(v, '$.created_time') IS NULL
             OR json_type(actor) IS DISTINCT FROM 'OBJECT'
             OR json_type(target) IS DISTINCT FROM 'OBJECT'
             OR json_type(actor, '$.id') IS NULL OR json_type(actor, '$.username') IS NULL
             OR json_type(actor, '$.firstname') IS NULL OR json_type(actor, '$.lastname') IS NULL
             OR json_type(actor, '$.picture') IS NULL OR json_type(actor, '$.is_business') IS NULL
             OR json_type(target, '$.id') IS NULL OR json_type(target, '$.username') IS NULL
             OR json_type(target, '$.firstname') IS NULL OR json_type(target, '$.lastname') IS NULL
             OR json_type(target, '$.picture') IS NULL OR json_type(target, '$.is_business') IS NULL
             AS missing
    FROM judged_parts
),
judged AS (
    SELECT line_id, archive_month, value,
           CASE WHEN v IS NULL THEN 'malformed_json'
                WHEN missing THEN 'missing_field'
                WHEN NOT (coalesce(regexp_full_match(from_id_text, '-?[0-9]+'), false)
                          AND TRY_CAST(from_id_text AS BIGINT) IS NOT NULL
                          AND coalesce(regexp_full_match(to_id_text, '-?[0-9]+'), false)
                          AND TRY_CAST(to_id_text AS BIGINT) IS NOT NULL) THEN 'bad_id'
           END AS reject_reason,
           CASE WHEN json_type(v, '$.payment_id') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(v, '$.payment_id') AS BIGINT) END AS payment_id,
           TRY_CAST(from_id_text AS BIGINT) AS from_id,
           json_extract_string(actor, '$.firstname') AS from_firstname,
           json_extract_string(actor, '$.lastname') AS from_lastname,
           json_extract_string(actor, '$.username') AS from_username,
           json_extract_string(actor, '$.picture') AS from_picture,
           TRY_CAST(to_id_text AS BIGINT) AS to_id,
           json_extract_string(target, '$.firstname') AS to_firstname,
           json_extract_string(target, '$.lastname') AS to_lastname,
           json_extract_string(target, '$.username') AS to_username,
           json_extract_string(target, '$.picture') AS to_picture,
           json_extract_string(v, '$.message') AS message,
           CASE WHEN json_type(v, '$.created_time') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(v, '$.created_time'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(json_extract_string(v, '$.created_time'), '%Y-%m-%dT%H:%M:%SZ') END
             AS created_time,
           (json_type(actor, '$.is_business') = 'BOOLEAN' AND json_extract_string(actor, '$.is_business') = 'true')
             OR (json_type(target, '$.is_business') = 'BOOLEAN' AND json_extract_string(target, '$.is_business') = 'true')
             AS is_business
    FROM judged_fields
),
parsed AS (
    SELECT * FROM judged WHERE reject_reason IS NULL
),
strict AS (
    SELECT * FROM parsed WHERE NOT coalesce(is_business, false)
)
