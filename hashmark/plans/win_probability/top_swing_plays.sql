SELECT year, season_type, week,
    row_number() OVER (
        PARTITION BY year, season_type, week
        ORDER BY round(abs(home_wpa), 9) DESC, game_id, w.play_number
    )::INT AS place,
    game_id, w.play_number, play_id, offense, play_text, home_wpa
FROM ${win_probability_added} w JOIN ${latest_plays} USING (game_id, play_id)
WHERE spread_adjusted = 'false' AND home_wpa IS NOT NULL
QUALIFY place <= 10
