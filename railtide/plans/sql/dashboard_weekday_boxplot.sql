WITH boxes AS (
    SELECT corridor_name, dayname(train_departure_date_short) AS week_day, count(*) AS day_count,
           quantile_cont(passengers, 0.25) AS q1, median(passengers) AS median_passengers,
           quantile_cont(passengers, 0.75) AS q3, list(passengers) AS days
    FROM daily_demand
    WHERE passengers IS NOT NULL AND train_departure_date_short <= DATE '2024-08-06'
    GROUP BY ALL
)
SELECT * EXCLUDE (days, inside), list_min(inside) AS lower_whisker, list_max(inside) AS upper_whisker,
       day_count - len(inside) AS outliers
FROM (SELECT *, [p FOR p IN days IF p BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS inside
      FROM boxes)
