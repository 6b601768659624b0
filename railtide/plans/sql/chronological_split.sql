-- uses: observed
SELECT corridor_name, train_departure_date_short, passengers, place::INT AS row_position,
       if(horizon > 0, 'test', 'train') AS split_name, if(horizon > 0, horizon, NULL)::INT AS horizon,
       horizon BETWEEN 1 AND 140 AS near_test
FROM observed
