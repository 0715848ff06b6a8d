-- with: _payments _labels
SELECT k.keyword_id, k.category, k.keyword,
       count(h.line_id)::BIGINT AS matched, (count(*) FILTER (WHERE h.rules = 1))::BIGINT AS sole
FROM label_keywords k LEFT JOIN (
    SELECT m.line_id, r.keyword_id, count(*) OVER (PARTITION BY m.line_id, r.category) AS rules
    FROM normalized_messages m JOIN label_keywords r ON contains(m.message_norm, r.keyword)
) h ON h.keyword_id = k.keyword_id
GROUP BY ALL
