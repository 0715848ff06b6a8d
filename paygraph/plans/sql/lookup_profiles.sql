SELECT id, username, firstname, lastname, picture, num_transactions, food_neighbors, drinks_neighbors,
       transportation_neighbors, bills_neighbors, uncategorized_neighbors
FROM stored_profiles WHERE id IN (SELECT user_id FROM profile_lookups)
