-- uses: demand
WITH days AS (
    SELECT *, strftime(day, '%m-%d') AS month_day,
           if(count(*) OVER around = 365, avg(passengers) OVER around, NULL) AS trend
    FROM demand WHERE passengers IS NOT NULL AND month_day <> '02-29'
    WINDOW around AS (PARTITION BY corridor_name ORDER BY day ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY corridor_name) >= 730
), seasons AS (
    SELECT corridor_name, month_day,
           avg(passengers - trend) - avg(avg(passengers - trend)) OVER (PARTITION BY corridor_name) AS seasonal
    FROM days GROUP BY 1, 2
)
SELECT corridor_name, train_departure_date_short, passengers, trend, seasonal,
       passengers - trend - seasonal AS remainder
FROM days JOIN seasons USING (corridor_name, month_day)
