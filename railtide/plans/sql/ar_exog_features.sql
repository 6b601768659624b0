-- uses: demand
SELECT corridor_name, train_departure_date_short, passengers, price_ratio AS ratio_prices,
       if(price_ratio > 0, passengers * price_ratio ** 0.7661, NULL) AS adjusted_passengers,
       lag(adjusted_passengers, 364) OVER series AS lag_364,
       lag(adjusted_passengers, 354) OVER series AS lag_354,
       number_of_services AS num_services, year(day)::INT AS calendar_year,
       ((day - first(day) OVER series) // 7)::INT AS elapsed_weeks
FROM demand WINDOW series AS (PARTITION BY corridor_name ORDER BY day)
