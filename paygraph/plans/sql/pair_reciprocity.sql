-- with: _payments _labels
SELECT category, count(*)::BIGINT AS pairs,
       count(*) FILTER (WHERE fwd > 0 AND bwd > 0)::BIGINT AS reciprocal_pairs,
       (count(*) FILTER (WHERE fwd > 0 AND bwd > 0))::DOUBLE / count(*) AS reciprocity
FROM (
    SELECT category, least(from_id, to_id) AS u, greatest(from_id, to_id) AS v,
           count(*) FILTER (WHERE from_id < to_id) AS fwd, count(*) FILTER (WHERE from_id > to_id) AS bwd
    FROM labelled_edges WHERE from_id <> to_id GROUP BY ALL
) GROUP BY category
