SELECT * REPLACE (
    if(play_type IN (
        'Rush', 'Pass Reception', 'Passing Touchdown', 'Rushing Touchdown',
        'Pass Interception Return'
    ), success, 0) AS success
)
FROM ${success_flag}
