-- with: _payments _labels
SELECT category, node, count(*)::BIGINT AS triangles
FROM (
    SELECT x.category, x.u AS a, x.v AS b, y.v AS c
    FROM loop_free x JOIN loop_free y ON x.category = y.category AND x.u = y.u AND x.v < y.v
    JOIN loop_free z ON z.category = x.category AND z.u = x.v AND z.v = y.v
) t, unnest([a, b, c]) AS n(node)
GROUP BY ALL
