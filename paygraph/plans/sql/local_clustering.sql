-- with: _payments _labels
SELECT d.category, d.node, d.degree, coalesce(t.triangles, 0) / (d.degree * (d.degree - 1) / 2.0) AS clustering
FROM (SELECT category, node, count(*)::BIGINT AS degree
      FROM (SELECT category, u AS node FROM loop_free UNION ALL SELECT category, v FROM loop_free)
      GROUP BY ALL HAVING count(*) >= 2) d
LEFT JOIN (
    SELECT category, node, count(*) AS triangles
    FROM (
        SELECT x.category, x.u AS a, x.v AS b, y.v AS c
        FROM loop_free x JOIN loop_free y ON x.category = y.category AND x.u = y.u AND x.v < y.v
        JOIN loop_free z ON z.category = x.category AND z.u = x.v AND z.v = y.v
    ) t, unnest([a, b, c]) AS n(node)
    GROUP BY ALL
) t USING (category, node)
