SELECT * EXCLUDE (usage),
    if(isnan(usage.overall), NULL, usage.overall) AS overall,
    if(isnan(usage.pass), NULL, usage.pass) AS pass,
    if(isnan(usage.rush), NULL, usage.rush) AS rush,
    if(isnan(usage.downs.standard), NULL, usage.downs.standard) AS downs_standard,
    if(isnan(usage.downs.passing), NULL, usage.downs.passing) AS downs_passing
FROM player_usage
