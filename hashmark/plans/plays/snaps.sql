SELECT *, if(offense = away, 100 - yard_line, yard_line) AS spot
FROM ${latest_plays}
WHERE play_type IN ${scrimmage_types}
    OR play_type IN ('Pass Interception', 'Punt', 'Field Goal Good', 'Field Goal Missed')
