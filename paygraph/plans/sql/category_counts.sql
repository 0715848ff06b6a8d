-- with: _payments _labels
SELECT category, count(*)::BIGINT AS n FROM labelled_edges GROUP BY category
