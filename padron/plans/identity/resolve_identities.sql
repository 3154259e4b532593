SELECT source, row_id, person_id, coalesce(n_keys, 0) AS n_keys FROM row_owners
