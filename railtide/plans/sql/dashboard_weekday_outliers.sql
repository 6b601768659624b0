SELECT corridor_name, train_departure_date_short, week_day, passengers,
       2.5 * q1 - 1.5 * q3 AS lower_fence, 2.5 * q3 - 1.5 * q1 AS upper_fence
FROM (
    SELECT *, dayname(train_departure_date_short) AS week_day,
           quantile_cont(passengers, 0.25) OVER box AS q1, quantile_cont(passengers, 0.75) OVER box AS q3
    FROM daily_demand WHERE train_departure_date_short <= DATE '2024-08-06'
    WINDOW box AS (PARTITION BY corridor_name, week_day)
)
WHERE passengers < lower_fence OR passengers > upper_fence
