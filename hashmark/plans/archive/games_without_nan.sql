SELECT * REPLACE (
    if(isnan(home_win_prob), NULL, home_win_prob) AS home_win_prob,
    if(isnan(excitement_index), NULL, excitement_index) AS excitement_index
)
FROM games
