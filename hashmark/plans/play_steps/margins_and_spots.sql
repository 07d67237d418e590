SELECT play_id, fetched_at,
    abs(offense_score::BIGINT - defense_score) AS score_margin,
    if(offense = away, 100 - yard_line, yard_line) AS spot,
    yards_gained / nullif(distance, 0) AS yards_dist
FROM plays
