WITH gaps AS (
    SELECT *, list_filter([
        if(drive_number IS NULL, 'drive_number', ''), if(play_number IS NULL, 'play_number', ''),
        if(offense IS NULL, 'offense', ''), if(defense IS NULL, 'defense', ''),
        if(home IS NULL, 'home', ''), if(away IS NULL, 'away', ''),
        if(offense_score IS NULL, 'offense_score', ''),
        if(defense_score IS NULL, 'defense_score', ''),
        if(period IS NULL, 'period', ''), if(clock IS NULL, 'clock', ''),
        if(yard_line IS NULL, 'yard_line', ''), if(down IS NULL, 'down', ''),
        if(distance IS NULL, 'distance', ''), if(yards_gained IS NULL, 'yards_gained', ''),
        if(play_text IS NULL, 'play_text', ''), if(ppa IS NULL, 'ppa', ''),
        if(wallclock IS NULL, 'wallclock', '')
    ], lambda name: name <> '')[1] AS gap
    FROM ${plays_without_nan}
), outcomes AS (
    SELECT year, gap,
        CASE
            WHEN play_type IS NULL OR play_type NOT IN ${scrimmage_types} THEN 'play_type'
            WHEN gap IS NOT NULL THEN 'missing_value'
            WHEN period NOT BETWEEN 1 AND 4 THEN 'period'
            WHEN abs(offense_score - defense_score) > [NULL, 36, 26, 20][period] THEN 'garbage_time'
            ELSE 'kept'
        END AS outcome
    FROM gaps
)
SELECT year, outcome, if(outcome = 'missing_value', gap, 'none') AS first_missing,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM outcomes
GROUP BY year, outcome, first_missing
