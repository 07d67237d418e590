WITH entries AS (
    SELECT year, player_id, game_id, e.name AS name, trim(e.value, ' ') AS text
    FROM (SELECT *, unnest(stats) AS e FROM player_game_logs WHERE player_id IS NOT NULL)
), readable AS (
    SELECT year, player_id, game_id, name AS stat, text
    FROM entries
    WHERE name NOT IN ('rush_avg', 'pass_comp_att') AND regexp_full_match(text, '-?\d{1,9}')
    UNION ALL
    SELECT year, player_id, game_id, unnest(['pass_comp', 'pass_att']), unnest(split(text, '/'))
    FROM entries
    WHERE name = 'pass_comp_att' AND regexp_full_match(text, '-?\d{1,9}/-?\d{1,9}')
)
SELECT year, player_id, game_id, stat, max(text::BIGINT) AS value FROM readable GROUP BY ALL
