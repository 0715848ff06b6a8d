-- Shared step: one simple graph per created month and category.  Needs _labels.sql.
monthly_graph AS (
    SELECT strftime(created_time, '%Y-%m') AS month, category,
           least(from_id, to_id) AS u, greatest(from_id, to_id) AS v, min(seq) AS seq
    FROM labelled_edges WHERE created_time IS NOT NULL GROUP BY ALL
),
monthly_lf AS (
    SELECT * FROM monthly_graph WHERE u <> v
)
