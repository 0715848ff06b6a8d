-- with: _payments _labels
SELECT c.category, c.n,
       CASE WHEN t.total > 0 AND cov.coverage > 0 THEN t.total / cov.coverage END AS est_total,
       CASE WHEN t.total > 0 AND cov.coverage > 0 THEN c.n / (t.total / cov.coverage) END AS ratio
FROM (SELECT category, count(*)::BIGINT AS n FROM labelled_edges GROUP BY category) c,
     (SELECT count(*)::DOUBLE AS total FROM labelled_edges) t,
     (SELECT CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE categories <> ['uncategorized']))::DOUBLE / count(*) END
             AS coverage FROM categorized) cov
