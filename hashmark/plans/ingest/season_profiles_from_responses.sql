WITH plays AS (
    SELECT * EXCLUDE (response_id, record_index)
    FROM ${ingest_play_responses}
    WHERE year = 2019 AND season_type = 'regular' AND week BETWEEN 1 AND 14
)
SELECT * FROM ${team_profiles}
