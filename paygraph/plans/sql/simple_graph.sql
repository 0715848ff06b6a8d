-- with: _payments _labels
SELECT category, u, v, seq FROM simple_graph
