-- with: _payments _labels
SELECT u, v, list_sort(list(category)) AS categories, count(*)::INTEGER AS n_categories
FROM simple_graph GROUP BY u, v HAVING count(*) >= 2
