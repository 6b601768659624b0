-- uses: offer, tickets, od_lengths
WITH trains AS (
    SELECT train_departure_date_short, train_number, class, corridor_name, route_km,
           max(composition) AS composition
    FROM offer GROUP BY ALL
), carried AS (
    SELECT train_departure_date_short, train_number, class, count(*) AS seated, sum(od_km) AS km
    FROM (SELECT * REPLACE (lpad(train_number, 5, '0') AS train_number) FROM tickets)
    LEFT JOIN od_lengths USING (train_number, od)
    WHERE profile <> 'Infant' GROUP BY ALL
)
SELECT trains.*, composition::BIGINT * if(class = 'Economy', 304, 113) AS available_seats,
       (available_seats * route_km)::DECIMAL(38, 6) AS seats_km, ifnull(seated, 0) AS passengers,
       ifnull(km, 0)::DECIMAL(38, 6) AS passengers_km,
       passengers_km / nullif(seats_km, 0) AS load_factor
FROM trains LEFT JOIN carried USING (train_departure_date_short, train_number, class)
