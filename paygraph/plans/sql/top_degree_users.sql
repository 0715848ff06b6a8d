-- with: _payments _labels
SELECT category, rank::INTEGER AS rank, node, degree FROM (
    SELECT category, node, degree, row_number() OVER (PARTITION BY category ORDER BY degree DESC, node) AS rank
    FROM (SELECT category, node, count(*)::BIGINT AS degree
          FROM (SELECT category, u AS node FROM simple_graph UNION ALL SELECT category, v FROM simple_graph)
          GROUP BY ALL)
) WHERE rank <= 10
