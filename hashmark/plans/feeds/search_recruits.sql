WITH class AS (
    SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating)
    FROM player_recruiting
    WHERE year = 2019
), school AS (
    SELECT * FROM class WHERE classification = 'HighSchool'
)
SELECT 'position' AS search, * FROM school WHERE position = 'WR'
UNION ALL
SELECT 'position_state', * FROM school WHERE position = 'WR' AND state = 'QA'
UNION ALL
SELECT 'team', * FROM school WHERE team = 'Fallehurst A&M'
UNION ALL
SELECT 'juco', * FROM class WHERE classification = 'JUCO'
