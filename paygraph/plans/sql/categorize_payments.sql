-- with: _payments _labels
SELECT line_id, payment_id, categories FROM categorized
