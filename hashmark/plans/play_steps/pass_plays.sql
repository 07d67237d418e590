SELECT * FROM ${prepare_plays} WHERE play_text LIKE '%pass%'
