SELECT play_id, fetched_at, play_text LIKE '%pass%' AS has_pass, play_text LIKE '%run%' AS has_run
FROM plays
