SELECT * FROM ${all_player_usage} WHERE year = 2019 AND exclude_garbage_time = 'false'
