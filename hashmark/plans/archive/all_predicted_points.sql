SELECT * REPLACE (if(isnan(g.predicted_points), NULL, g.predicted_points) AS predicted_points)
FROM predicted_points g
WHERE down BETWEEN 1 AND 4 AND distance BETWEEN 1 AND 99
