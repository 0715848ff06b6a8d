-- with: _payments _labels
SELECT from_id, to_id, seq FROM labelled_edges WHERE category = 'food'
