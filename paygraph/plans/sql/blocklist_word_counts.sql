-- with: _payments
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(json_extract_string(v, '$.message'), ' ')) AS word
      FROM judged_text WHERE json_type(v, '$.message') = 'VARCHAR')
WHERE word NOT IN (SELECT word FROM word_blocklist)
GROUP BY word
