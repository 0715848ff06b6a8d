-- Shared steps: normalise strict messages, label them and fan out category edges.
-- Needs the strict CTE of _payments.sql.  Longer emoji are replaced first.
emoji_order AS (
    SELECT emoji, alias, row_number() OVER (ORDER BY length(emoji) DESC, emoji) AS i FROM emoji_aliases
),
normalized(line_id, i, txt) AS (
    SELECT line_id, 0, coalesce(message, '') FROM strict
    UNION ALL
    SELECT n.line_id, n.i + 1, replace(n.txt, e.emoji, '[:' || e.alias || ']')
    FROM normalized n JOIN emoji_order e ON e.i = n.i + 1
),
normalized_messages AS (
    SELECT line_id, lower(txt) AS message_norm
    FROM normalized WHERE i = (SELECT count(*) FROM emoji_order)
),
keyword_hits AS (
    SELECT m.line_id, list_sort(list_distinct(list(k.category))) AS hits
    FROM normalized_messages m JOIN label_keywords k ON contains(m.message_norm, k.keyword)
    GROUP BY m.line_id
),
categorized AS (
    SELECT s.*, coalesce(h.hits, ['uncategorized']) AS categories
    FROM strict s LEFT JOIN keyword_hits h USING (line_id)
),
category_edges AS (
    SELECT line_id, archive_month, created_time, unnest(categories) AS category, from_id, to_id, payment_id AS seq
    FROM categorized
),
labelled_edges AS (
    SELECT * FROM category_edges WHERE category <> 'uncategorized'
),
simple_graph AS (
    SELECT category, least(from_id, to_id) AS u, greatest(from_id, to_id) AS v, min(seq) AS seq
    FROM labelled_edges GROUP BY ALL
),
loop_free AS (
    SELECT * FROM simple_graph WHERE u <> v
)
