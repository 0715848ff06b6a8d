-- with: _payments _labels
SELECT category, node, count(*)::BIGINT AS degree
FROM (SELECT category, u AS node FROM simple_graph UNION ALL SELECT category, v FROM simple_graph)
GROUP BY ALL
