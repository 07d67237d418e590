WITH matched AS (
    SELECT p.year, offense, success, ppa,
        if(offense = g.home, home_conference, away_conference) AS conference,
        if(offense = g.home, away_conference, home_conference) AS other
    FROM ${prepare_plays} p JOIN ${latest_games} g ON g.id = p.game_id
    WHERE offense IN (g.home, g.away)
), totals AS (
    SELECT year, conference, count(DISTINCT offense) AS team_count, count(*) AS play_count,
        avg(success) AS success_rate, avg(ppa) FILTER (success = 1) AS isoppp,
        avg(success) FILTER (other IS DISTINCT FROM conference) AS outside_success_rate
    FROM matched
    WHERE conference IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER w + count(*) OVER w) / 2 / count(*) OVER (PARTITION BY year) AS success_rank
FROM totals
WINDOW w AS (PARTITION BY year ORDER BY round(success_rate, 12))
