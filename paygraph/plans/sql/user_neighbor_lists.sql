-- with: _payments _labels
SELECT id,
       coalesce(list(other ORDER BY seq NULLS FIRST, line_id, side) FILTER (WHERE category = 'food'), []::BIGINT[]) AS food_neighbors,
       coalesce(list(other ORDER BY seq NULLS FIRST, line_id, side) FILTER (WHERE category = 'drinks'), []::BIGINT[]) AS drinks_neighbors,
       coalesce(list(other ORDER BY seq NULLS FIRST, line_id, side) FILTER (WHERE category = 'transportation'), []::BIGINT[]) AS transportation_neighbors,
       coalesce(list(other ORDER BY seq NULLS FIRST, line_id, side) FILTER (WHERE category = 'bills'), []::BIGINT[]) AS bills_neighbors,
       coalesce(list(other ORDER BY seq NULLS FIRST, line_id, side) FILTER (WHERE category = 'uncategorized'), []::BIGINT[]) AS uncategorized_neighbors
FROM (
    SELECT from_id AS id, to_id AS other, category, seq, line_id, 0 AS side FROM category_edges
    UNION ALL
    SELECT to_id, from_id, category, seq, line_id, 1 FROM category_edges
) GROUP BY id
