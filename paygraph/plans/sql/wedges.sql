-- with: _payments _labels
SELECT x.category, x.nbr AS a, x.node AS centre, y.nbr AS b, greatest(x.seq, y.seq) AS seq
FROM (SELECT category, u AS node, v AS nbr, seq FROM loop_free UNION ALL SELECT category, v, u, seq FROM loop_free) x
JOIN (SELECT category, u AS node, v AS nbr, seq FROM loop_free UNION ALL SELECT category, v, u, seq FROM loop_free) y
  ON x.category = y.category AND x.node = y.node AND x.nbr < y.nbr
