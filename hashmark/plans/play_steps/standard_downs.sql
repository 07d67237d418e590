SELECT * FROM ${prepare_plays} WHERE ${down_kind} = 'standard'
