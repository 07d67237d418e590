SELECT * REPLACE (if(offense = away, 100 - yard_line, yard_line) AS yard_line)
FROM ${competitive_plays}
WHERE play_type IN ${scrimmage_types} AND COLUMNS(*) IS NOT NULL
