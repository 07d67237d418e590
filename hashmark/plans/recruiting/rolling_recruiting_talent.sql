WITH classes AS (
    SELECT team, year, max(points) AS points
    FROM team_recruiting
    WHERE team IS NOT NULL AND NOT isnan(points)
    GROUP BY ALL
), rosters AS (
    SELECT y.year, team, count(*) AS class_count, avg(points) AS talent
    FROM (SELECT DISTINCT year FROM classes) y
    JOIN classes c ON c.year BETWEEN y.year - 3 AND y.year
    GROUP BY ALL
)
SELECT *, (rank() OVER w + count(*) OVER w) / 2 / count(*) OVER (PARTITION BY year) AS talent_rank
FROM rosters
WINDOW w AS (PARTITION BY year ORDER BY round(talent, 9))
