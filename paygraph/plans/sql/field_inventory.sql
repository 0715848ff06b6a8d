WITH records AS (
    SELECT line_id, archive_month, value::JSON AS record FROM payment_archive
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
fields AS (
    SELECT DISTINCT line_id, archive_month, regexp_replace(substr(t.fullkey, 3), '\[\d+\]', '[]', 'g') AS path,
           CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                       WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM records, json_tree(records.record) t WHERE t.fullkey <> '$'
)
SELECT path, json_type, count(*)::BIGINT AS lines, min(archive_month) AS first_month, max(archive_month) AS last_month
FROM fields GROUP BY ALL
