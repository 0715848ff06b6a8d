SELECT count(*)::BIGINT AS n_users FROM stored_profiles
