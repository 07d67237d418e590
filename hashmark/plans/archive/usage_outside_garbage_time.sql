SELECT * FROM ${all_player_usage} WHERE exclude_garbage_time = 'true'
