SELECT * FROM games QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC)
