-- The newest version of every order.
SELECT * EXCLUDE (local_ts) FROM cur_local
