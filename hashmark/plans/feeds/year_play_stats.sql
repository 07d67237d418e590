SELECT * FROM play_stats WHERE year = 2019 AND team = 'Unaffiliated' AND stat_type_id = 1
