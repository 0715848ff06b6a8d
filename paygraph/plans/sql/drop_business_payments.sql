-- with: _payments
SELECT line_id, payment_id, from_id, to_id, message, created_time FROM strict
