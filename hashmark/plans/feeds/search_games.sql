WITH season AS ${season_games}
SELECT 'team' AS search, * FROM season WHERE 'Fallehurst A&M' IN (home, away)
UNION ALL
SELECT 'home', * FROM season WHERE home = 'Fallehurst A&M'
UNION ALL
SELECT 'conference', * FROM season
WHERE 'Horbocrest Conference' IN (home_conference, away_conference)
UNION ALL
SELECT 'conference_away', * FROM season
WHERE 'Horbocrest Conference' IN (home_conference, away_conference) AND away = 'Unaffiliated'
UNION ALL
SELECT 'id', * FROM season WHERE id = (SELECT min(id) FROM season)
