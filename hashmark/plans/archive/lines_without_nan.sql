SELECT * REPLACE (
    if(isnan(spread), NULL, spread) AS spread,
    if(isnan(over_under), NULL, over_under) AS over_under
)
FROM betting_lines
