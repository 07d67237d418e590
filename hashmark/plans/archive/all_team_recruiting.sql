SELECT * REPLACE (if(isnan(points), NULL, points) AS points) FROM team_recruiting
