SELECT play_id, fetched_at, play_type, play_text, run_attempt FROM ${prepare_plays}
