WITH spellings AS (
    SELECT team, count(*) AS mentions,
        translate(trim(team, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded
    FROM (
        SELECT unnest([offense, defense]) AS team FROM plays
        UNION ALL
        SELECT unnest([home, away]) FROM games
    )
    WHERE team IS NOT NULL
    GROUP BY team
)
SELECT team, mentions,
    first_value(team) OVER w AS usual_team, first_value(mentions) OVER w AS usual_mentions
FROM spellings
WINDOW w AS (PARTITION BY folded ORDER BY mentions DESC, team)
QUALIFY team <> usual_team
