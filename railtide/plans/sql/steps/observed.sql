-- The days with known passengers; horizon is positive on test days.
SELECT corridor_name, train_departure_date_short, passengers,
       row_number() OVER (PARTITION BY corridor_name ORDER BY train_departure_date_short) AS place,
       place - count(*) OVER (PARTITION BY corridor_name) * 4 // 5 AS horizon
FROM daily_demand WHERE passengers IS NOT NULL
