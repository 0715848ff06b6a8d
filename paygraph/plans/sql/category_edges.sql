-- with: _payments _labels
SELECT line_id, category, from_id, to_id, seq FROM category_edges
