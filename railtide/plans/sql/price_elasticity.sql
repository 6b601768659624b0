-- uses: demand
WITH logs AS (
    SELECT corridor_name, ln(passengers) AS y, ln(price_ratio) AS x,
           regr_slope(y, x) OVER corridor AS elasticity, regr_intercept(y, x) OVER corridor AS intercept
    FROM demand WHERE passengers > 0 AND price_ratio > 0
    WINDOW corridor AS (PARTITION BY corridor_name)
), fits AS (
    SELECT corridor_name, elasticity, intercept, sum((y - intercept - elasticity * x) ** 2) AS sse,
           1 - sse / regr_syy(y, x) AS r2, sqrt(sse / (count(*) - 2) / regr_sxx(y, x)) AS std_error
    FROM logs GROUP BY 1, 2, 3
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT corridor_name, observations, elasticity, intercept, r2, std_error,
       elasticity / nullif(std_error, 0) AS t_value
FROM (SELECT corridor_name, count() FILTER (passengers > 0 AND price_ratio > 0) AS observations
      FROM demand GROUP BY 1)
LEFT JOIN fits USING (corridor_name)
