SELECT game_id, play_id, home, away,
    if(offense = home, offense_score, defense_score) AS home_score,
    if(offense = home, defense_score, offense_score) AS away_score,
    offense, period, down, distance, play_type
FROM plays
WHERE offense IN (home, away)
    AND COLUMNS(['home', 'away', 'offense_score', 'defense_score']) IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY game_id ORDER BY play_id DESC, fetched_at DESC)
