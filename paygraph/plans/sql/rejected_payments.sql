-- with: _payments
SELECT line_id, archive_month, reject_reason, value FROM judged WHERE reject_reason IS NOT NULL
