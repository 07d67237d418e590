WITH cases AS (
    SELECT unnest(['form', 'success', 'talent']) AS signal,
        unnest([home_form - away_form, home_success - away_success, home_talent - away_talent]) AS x,
        [m.year, (season_type <> 'regular')::INT, week] AS turn, spread, home_margin AS y
    FROM ${pregame_matchups} m JOIN ${latest_games} g ON g.id = m.game_id
), fits AS (
    SELECT due.signal, due.turn, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM (SELECT DISTINCT signal, turn FROM cases) due
    JOIN cases past ON past.signal = due.signal AND past.turn < due.turn
    GROUP BY ALL
    HAVING count(x) >= 30 AND round(min(x), 9) < round(max(x), 9)
), bets AS (
    SELECT signal, turn, round(intercept + slope * x + spread, 6) AS edge,
        sign(edge) * (y + spread) AS cover
    FROM cases JOIN fits USING (signal, turn)
), weeks AS (
    SELECT signal, turn, count(*) FILTER (cover > 0) AS covers,
        count(*) FILTER (cover < 0) AS misses, count(*) FILTER (cover = 0) AS pushes
    FROM bets
    WHERE abs(edge) >= 3
    GROUP BY ALL
)
SELECT signal, turn[1] AS year, if(turn[2] = 0, 'regular', 'other') AS phase, turn[3] AS week,
    covers, misses, pushes, 100 * covers - 110 * misses AS profit,
    (sum(profit) OVER (PARTITION BY signal ORDER BY turn))::BIGINT AS balance
FROM weeks
