WITH rosters AS (
    SELECT year, team, player_id, coalesce(max(overall), 0) AS weight
    FROM ${all_player_usage}
    WHERE exclude_garbage_time = 'false' AND team IS NOT NULL
    GROUP BY ALL
), fates AS (
    SELECT *, (
        SELECT bool_or(n.team = r.team) FROM rosters n
        WHERE n.player_id = r.player_id AND n.year = r.year + 1
    ) AS stays
    FROM rosters r
    WHERE year + 1 IN (SELECT year FROM rosters)
)
SELECT year, team,
    count(*) FILTER (stays) AS returning_players,
    count(*) FILTER (NOT stays) AS transferring_players,
    count(*) FILTER (stays IS NULL) AS leaving_players,
    sum(if(stays, weight, 0)) / nullif(sum(weight), 0) AS returning_share,
    sum(if(NOT stays, weight, 0)) / nullif(sum(weight), 0) AS transferring_share
FROM fates
GROUP BY ALL
