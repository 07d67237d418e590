SELECT * FROM ${all_predicted_points} WHERE down = 1
