SELECT * FROM ${plays_without_nan} WHERE play_type IN ${scrimmage_types}
