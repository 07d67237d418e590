WITH shares AS (
    SELECT year, team, player_id,
        max(overall) FILTER (exclude_garbage_time = 'false') AS all_usage,
        max(overall) FILTER (exclude_garbage_time = 'true') AS competitive_usage
    FROM ${all_player_usage}
    WHERE team IS NOT NULL AND overall IS NOT NULL AND exclude_garbage_time IN ('true', 'false')
    GROUP BY ALL
)
SELECT *, competitive_usage - all_usage AS shift,
    if(all_usage IS NULL, NULL, rank() OVER (
        PARTITION BY year, team ORDER BY all_usage DESC NULLS LAST
    )) AS all_place,
    if(competitive_usage IS NULL, NULL, rank() OVER (
        PARTITION BY year, team ORDER BY competitive_usage DESC NULLS LAST
    )) AS competitive_place
FROM shares
