-- with: _payments _labels
SELECT p.id, p.username, p.firstname, p.lastname, p.picture, p.num_transactions,
       coalesce(n.food_neighbors, []::BIGINT[]) AS food_neighbors,
       coalesce(n.drinks_neighbors, []::BIGINT[]) AS drinks_neighbors,
       coalesce(n.transportation_neighbors, []::BIGINT[]) AS transportation_neighbors,
       coalesce(n.bills_neighbors, []::BIGINT[]) AS bills_neighbors,
       coalesce(n.uncategorized_neighbors, []::BIGINT[]) AS uncategorized_neighbors
FROM (
    SELECT id, arg_max(struct_pack(username, firstname, lastname, picture), ord) AS a, count(*)::BIGINT AS num_transactions
    FROM (
        SELECT from_id AS id, from_username AS username, from_firstname AS firstname, from_lastname AS lastname,
               from_picture AS picture, [coalesce(payment_id, -9223372036854775808), line_id, 1] AS ord FROM strict
        UNION ALL
        SELECT to_id, to_username, to_firstname, to_lastname, to_picture,
               [coalesce(payment_id, -9223372036854775808), line_id, 0] FROM strict
    ) GROUP BY id
) q, LATERAL (SELECT q.id, q.a.username, q.a.firstname, q.a.lastname, q.a.picture, q.num_transactions) p
LEFT JOIN (
    SELECT id,
           list(other ORDER BY seq NULLS FIRST, line_id, side) FILTER (WHERE category = 'food') AS food_neighbors,
           list(other ORDER BY seq NULLS FIRST, line_id, side) FILTER (WHERE category = 'drinks') AS drinks_neighbors,
           list(other ORDER BY seq NULLS FIRST, line_id, side) FILTER (WHERE category = 'transportation') AS transportation_neighbors,
           list(other ORDER BY seq NULLS FIRST, line_id, side) FILTER (WHERE category = 'bills') AS bills_neighbors,
           list(other ORDER BY seq NULLS FIRST, line_id, side) FILTER (WHERE category = 'uncategorized') AS uncategorized_neighbors
    FROM (
        SELECT from_id AS id, to_id AS other, category, seq, line_id, 0 AS side FROM category_edges
        UNION ALL
        SELECT to_id, from_id, category, seq, line_id, 1 FROM category_edges
    ) GROUP BY id
) n ON n.id = p.id
