-- with: _payments
SELECT line_id, archive_month, reject_reason FROM judged
