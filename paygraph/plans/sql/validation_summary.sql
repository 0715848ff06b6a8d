-- with: _payments
SELECT archive_month,
       coalesce(reject_reason, CASE WHEN is_business THEN 'business' ELSE 'ok' END) AS outcome,
       count(*)::BIGINT AS n
FROM judged GROUP BY ALL
