WITH performance AS (
    SELECT year, team,
        unnest(['offense_success', 'defense_success', 'offense_isoppp', 'defense_isoppp'])
            AS measure,
        unnest([offense_success, defense_success, offense_isoppp, defense_isoppp]) AS value
    FROM ${team_profiles_by_season}
    UNION ALL
    SELECT year, team, 'win_share', win_share FROM ${team_standings}
), fits AS (
    SELECT year, measure, count(*) AS team_count,
        count(DISTINCT round(talent, 9)) > 1 AS talent_varies,
        count(DISTINCT round(value, 9)) > 1 AS value_varies,
        corr(value, talent) AS r, regr_slope(value, talent) AS b,
        regr_intercept(value, talent) AS a, avg(value) AS mean
    FROM performance JOIN ${rolling_recruiting_talent} USING (year, team)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT year, measure, team_count,
    if(talent_varies AND value_varies, r, NULL) AS correlation,
    if(talent_varies, if(value_varies, b, 0), NULL) AS slope,
    if(talent_varies, if(value_varies, a, mean), NULL) AS intercept
FROM fits
