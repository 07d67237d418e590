SELECT * REPLACE (if(distance = 0, 1, distance) AS distance) FROM ${nudge_goal_line}
