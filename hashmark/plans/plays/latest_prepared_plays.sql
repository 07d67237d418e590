SELECT DISTINCT * FROM ${prepare_plays} SEMI JOIN ${latest_plays} USING (play_id, fetched_at)
