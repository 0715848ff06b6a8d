-- with: _payments _labels _monthly
SELECT c.month, c.category,
       coalesce(e.edges, 0)::BIGINT AS edges, coalesce(w.wedges, 0)::BIGINT AS wedges,
       coalesce(t.triangles, 0)::BIGINT AS triangles,
       CASE WHEN coalesce(t.triangles, 0) > 0 THEN 3.0 * t.triangles / w.wedges ELSE 0.0 END AS transitivity
FROM (SELECT DISTINCT month, category FROM monthly_graph) c
LEFT JOIN (SELECT month, category, count(*) AS edges FROM monthly_lf GROUP BY ALL) e USING (month, category)
LEFT JOIN (SELECT month, category, sum(d * (d - 1) // 2) AS wedges
           FROM (SELECT month, category, node, count(*) AS d
                 FROM (SELECT month, category, u AS node FROM monthly_lf UNION ALL SELECT month, category, v FROM monthly_lf)
                 GROUP BY ALL)
           GROUP BY ALL) w USING (month, category)
LEFT JOIN (SELECT x.month, x.category, count(*) AS triangles
           FROM monthly_lf x JOIN monthly_lf y ON x.month = y.month AND x.category = y.category AND x.u = y.u AND x.v < y.v
           JOIN monthly_lf z ON z.month = x.month AND z.category = x.category AND z.u = x.v AND z.v = y.v
           GROUP BY ALL) t USING (month, category)
