-- with: _payments
SELECT coalesce(sum(n), 0)::BIGINT AS dropped_total FROM (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(string_split(json_extract_string(v, '$.message'), ' ')) AS word
          FROM judged_text WHERE json_type(v, '$.message') = 'VARCHAR')
    WHERE word IN (SELECT word FROM word_blocklist)
    GROUP BY word
)
