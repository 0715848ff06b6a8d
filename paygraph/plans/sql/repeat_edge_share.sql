-- with: _payments _labels
SELECT p.category, p.payments, g.pairs, 1 - g.pairs / p.payments AS repeat_share
FROM (SELECT category, count(*)::BIGINT AS payments FROM labelled_edges GROUP BY ALL) p
JOIN (SELECT category, count(*)::BIGINT AS pairs FROM simple_graph GROUP BY ALL) g USING (category)
