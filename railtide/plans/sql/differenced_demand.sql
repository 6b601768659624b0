SELECT corridor_name, train_departure_date_short, passengers,
       passengers - lag(passengers) OVER series AS first_difference,
       passengers - lag(passengers, 7) OVER series AS seasonal_difference,
       first_difference - lag(passengers, 7) OVER series + lag(passengers, 8) OVER series
           AS double_difference
FROM daily_demand WINDOW series AS (PARTITION BY corridor_name ORDER BY train_departure_date_short)
