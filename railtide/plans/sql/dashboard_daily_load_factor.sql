WITH days AS (
    SELECT *, abs(passengers_km::DECIMAL(38, 3) * 100000)::HUGEINT AS used,
           nullif(abs(seats_km::DECIMAL(38, 3) * 1000)::HUGEINT, 0) AS offered,
           used // offered AS percent, 2 * (used % offered) + percent % 2 > offered AS goes_up
    FROM daily_demand WHERE train_departure_date_short <= DATE '2024-08-06'
)
SELECT corridor_name, train_departure_date_short, dayname(train_departure_date_short) AS week_day,
       passengers,
       (sign(passengers_km) * sign(seats_km) * (percent + goes_up::INT))::DECIMAL(30, 0) * 0.01 AS load_factor
FROM days
