-- with: _payments _labels
SELECT g.category, g.u AS source, g.v AS target
FROM simple_graph g
JOIN (SELECT category, node, count(*) AS d
      FROM (SELECT category, u AS node FROM simple_graph UNION ALL SELECT category, v FROM simple_graph)
      GROUP BY ALL) du ON du.category = g.category AND du.node = g.u
JOIN (SELECT category, node, count(*) AS d
      FROM (SELECT category, u AS node FROM simple_graph UNION ALL SELECT category, v FROM simple_graph)
      GROUP BY ALL) dv ON dv.category = g.category AND dv.node = g.v
WHERE du.d >= 2 OR dv.d >= 2
