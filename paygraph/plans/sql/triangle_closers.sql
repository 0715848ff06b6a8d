-- with: _payments _labels
SELECT * FROM (
    WITH links AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY payment_id NULLS LAST, line_id) AS i
        FROM (
            SELECT least(from_id, to_id) AS u, greatest(from_id, to_id) AS v, payment_id, line_id, categories
            FROM categorized WHERE from_id <> to_id
            QUALIFY row_number() OVER (PARTITION BY u, v ORDER BY payment_id NULLS LAST, line_id) = 1
        )
    ),
    closed AS (
        SELECT greatest(x.i, y.i, z.i) AS i, count(*) AS triangles
        FROM links x JOIN links y ON x.u = y.u AND x.v < y.v JOIN links z ON z.u = x.v AND z.v = y.v
        GROUP BY ALL
    )
    SELECT category, count(*)::BIGINT AS links, coalesce(sum(triangles), 0)::BIGINT AS triangles
    FROM (SELECT i, unnest(categories) AS category FROM links) LEFT JOIN closed USING (i)
    GROUP BY category
)
