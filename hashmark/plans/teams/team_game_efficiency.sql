WITH prepared AS ${prepare_plays}, attack AS (
    SELECT game_id, offense AS team, count(*) AS off_plays, avg(success) AS off_success,
        avg(ppa) AS off_ppa, avg(ppa) FILTER (success = 1) AS off_isoppp
    FROM prepared
    GROUP BY ALL
), defence AS (
    SELECT game_id, defense AS team, count(*) AS def_plays, avg(success) AS def_success,
        avg(ppa) AS def_ppa, avg(ppa) FILTER (success = 1) AS def_isoppp
    FROM prepared
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(off_plays, 0) AS off_plays, coalesce(def_plays, 0) AS def_plays)
FROM attack FULL JOIN defence USING (game_id, team)
