SELECT * FROM ${decoded_play_stats}
