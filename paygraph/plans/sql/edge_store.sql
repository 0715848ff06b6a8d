-- with: _payments _labels
SELECT category, from_id, to_id, seq FROM labelled_edges
