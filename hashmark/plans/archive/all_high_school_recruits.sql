SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating)
FROM player_recruiting
WHERE classification = 'HighSchool'
