SELECT * FROM ${prepare_plays} WHERE success = 1
