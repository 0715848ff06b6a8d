-- with: _payments
SELECT line_id, payment_id, from_id, from_firstname, from_lastname, from_username, from_picture,
       to_id, to_firstname, to_lastname, to_username, to_picture, message, created_time, is_business
FROM parsed
