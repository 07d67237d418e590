SELECT * FROM ${plays_without_nan}
QUALIFY 1 = row_number() OVER (PARTITION BY play_id ORDER BY fetched_at DESC)
