-- with: _payments _labels
SELECT category, least(from_id, to_id) AS u, greatest(from_id, to_id) AS v,
       count(*)::BIGINT AS payments, count(*) FILTER (WHERE from_id <= to_id)::BIGINT AS forward,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM labelled_edges GROUP BY ALL
