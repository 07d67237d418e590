WITH grid AS (
    SELECT DISTINCT down AS d, distance AS n, yard_line AS x,
        if(isnan(g.predicted_points), NULL, g.predicted_points) AS p
    FROM predicted_points g
), fresh AS (
    SELECT x, p FROM grid WHERE d = 1 AND n = least(10, 100 - x)
), valued AS (
    SELECT play_id, game_id, offense, ppa,
        (SELECT p FROM grid WHERE d = down AND n = distance AND x = yard_line) AS points_before,
        CASE
            WHEN play_type IN ('Passing Touchdown', 'Rushing Touchdown') THEN 7
            WHEN play_type IN ('Interception Return Touchdown', 'Fumble Return Touchdown') THEN -7
            WHEN play_type = 'Safety' THEN -2
            WHEN play_type IN ('Pass Interception Return', 'Fumble Recovery (Opponent)')
                THEN -(SELECT p FROM fresh WHERE x = 100 - yard_line)
            WHEN yards_gained >= distance THEN (SELECT p FROM fresh WHERE x = y)
            WHEN down >= 4 THEN -(SELECT p FROM fresh WHERE x = 100 - y)
            ELSE (SELECT p FROM grid WHERE d = down + 1 AND n = distance - yards_gained AND x = y)
        END AS points_after
    FROM (SELECT *, yard_line + yards_gained AS y FROM ${prepare_plays})
)
SELECT *, points_after - points_before AS points_added FROM valued
