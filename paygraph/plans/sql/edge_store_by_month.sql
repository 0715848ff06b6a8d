-- with: _payments _labels
SELECT archive_month, category, from_id, to_id, seq FROM labelled_edges
