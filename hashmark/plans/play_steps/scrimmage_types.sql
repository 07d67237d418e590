'Rush', 'Pass Reception', 'Passing Touchdown', 'Rushing Touchdown', 'Pass Interception Return',
'Sack', 'Pass Incompletion', 'Fumble Recovery (Opponent)', 'Fumble Recovery (Own)',
'Interception Return Touchdown', 'Fumble Return Touchdown', 'Safety'
