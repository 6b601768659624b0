-- uses: demand
WITH complete AS (
    SELECT *, passengers * price_ratio ** 0.7661 AS adjusted FROM demand
    WHERE COLUMNS('^(passengers|number_of_services|revenue.*|price_mix_ratio)$') > 0
      AND isfinite(price_mix_ratio)
), days AS (
    SELECT corridor_name,
           ['passengers', 'num_services', 'ratio_prices', 'adjusted_passengers', 'lag_354', 'lag_364'] AS names,
           [passengers, number_of_services, price_ratio, adjusted,
            lag(adjusted, 354) OVER series, lag(adjusted, 364) OVER series] AS x
    FROM complete WINDOW series AS (PARTITION BY corridor_name ORDER BY day)
    QUALIFY row_number() OVER series > 364
)
SELECT corridor_name, names[a] AS feature_a, names[b] AS feature_b, count(*) AS observations,
       if(count(DISTINCT x[a]) > 1 AND count(DISTINCT x[b]) > 1, corr(x[a], x[b]), NULL) AS correlation
FROM (SELECT *, unnest(range(a + 1, 7)) AS b FROM (SELECT *, unnest(range(1, 7)) AS a FROM days))
GROUP BY ALL HAVING count(*) >= 3
