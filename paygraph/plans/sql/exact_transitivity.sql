-- with: _payments _labels
SELECT c.category,
       coalesce(e.edges, 0)::BIGINT AS edges, coalesce(w.wedges, 0)::BIGINT AS wedges,
       coalesce(t.triangles, 0)::BIGINT AS triangles,
       CASE WHEN coalesce(t.triangles, 0) > 0 THEN 3.0 * t.triangles / w.wedges ELSE 0.0 END AS transitivity
FROM (SELECT DISTINCT category FROM simple_graph) c
LEFT JOIN (SELECT category, count(*) AS edges FROM loop_free GROUP BY ALL) e USING (category)
LEFT JOIN (SELECT category, sum(d * (d - 1) // 2) AS wedges
           FROM (SELECT category, node, count(*) AS d
                 FROM (SELECT category, u AS node FROM loop_free UNION ALL SELECT category, v FROM loop_free)
                 GROUP BY ALL)
           GROUP BY ALL) w USING (category)
LEFT JOIN (SELECT x.category, count(*) AS triangles
           FROM loop_free x JOIN loop_free y ON x.category = y.category AND x.u = y.u AND x.v < y.v
           JOIN loop_free z ON z.category = x.category AND z.u = x.v AND z.v = y.v
           GROUP BY ALL) t USING (category)
