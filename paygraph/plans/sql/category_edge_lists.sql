-- with: _payments _labels
SELECT category, (((from_id % 16) + 16) % 16)::INTEGER AS bucket,
       list({'from_id': from_id, 'to_id': to_id} ORDER BY from_id, to_id) AS edges
FROM labelled_edges GROUP BY ALL
