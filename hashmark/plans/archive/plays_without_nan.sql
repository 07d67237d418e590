SELECT * REPLACE (if(isnan(ppa), NULL, ppa) AS ppa) FROM plays
