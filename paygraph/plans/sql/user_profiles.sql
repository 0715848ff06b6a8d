-- with: _payments
SELECT id, arg_max(struct_pack(username, firstname, lastname, picture), ord).username AS username,
       arg_max(struct_pack(username, firstname, lastname, picture), ord).firstname AS firstname,
       arg_max(struct_pack(username, firstname, lastname, picture), ord).lastname AS lastname,
       arg_max(struct_pack(username, firstname, lastname, picture), ord).picture AS picture,
       count(*)::BIGINT AS num_transactions
FROM (
    SELECT from_id AS id, from_username AS username, from_firstname AS firstname, from_lastname AS lastname,
           from_picture AS picture, [coalesce(payment_id, -9223372036854775808), line_id, 1] AS ord FROM strict
    UNION ALL
    SELECT to_id, to_username, to_firstname, to_lastname, to_picture,
           [coalesce(payment_id, -9223372036854775808), line_id, 0] FROM strict
) GROUP BY id
