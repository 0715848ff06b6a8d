-- with: _payments _labels
SELECT strftime(created_time, '%Y-%m') AS month, category, count(*)::BIGINT AS n
FROM labelled_edges WHERE created_time IS NOT NULL GROUP BY ALL
