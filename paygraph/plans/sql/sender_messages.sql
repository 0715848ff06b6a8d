-- with: _payments
SELECT line_id, json_extract_string(actor, '$.name') AS name,
       json_extract_string(actor, '$.username') AS username,
       json_extract_string(v, '$.message') AS message
FROM judged_parts WHERE json_type(actor) = 'OBJECT'
