WITH days AS (
    SELECT *, train_departure_date_short AS day,
           (max(day) OVER (PARTITION BY corridor_name) - DATE '2024-08-01')::INT AS horizon
    FROM daily_demand WHERE passengers IS NOT NULL
)
SELECT corridor_name, day AS origin_date, min(day) OVER behind AS history_start, horizon,
       list(passengers) OVER behind AS history_passengers,
       list(passengers) OVER ahead AS target_passengers,
       list(number_of_services) OVER ahead AS target_services
FROM days WHERE day < DATE '2024-08-01' AND horizon > 0
WINDOW behind AS (PARTITION BY corridor_name ORDER BY day ROWS 89 PRECEDING),
       ahead AS (PARTITION BY corridor_name ORDER BY day ROWS BETWEEN 1 FOLLOWING AND horizon FOLLOWING)
QUALIFY len(history_passengers) = 90 AND len(target_passengers) = horizon
