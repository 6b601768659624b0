-- uses: routes, od_lengths
WITH sold AS (
    SELECT * REPLACE (lpad(train_number, 5, '0') AS train_number)
    FROM (SELECT DISTINCT train_departure_date_short, train_number, od,
                 departure_date::DATE AS od_date FROM train_list)
), planned AS (
    SELECT * REPLACE (lpad(train_number, 5, '0') AS train_number)
    FROM (SELECT train_date AS train_departure_date_short, train_number, train_time AS planned_time,
                 max(composition) AS composition FROM composition_full GROUP BY ALL)
), paired AS (
    SELECT * FROM sold FULL JOIN planned USING (train_departure_date_short, train_number)
)
SELECT train_departure_date_short, train_number, planned_time,
       unnest(['Economy', 'Business']) AS class, od, od_date, composition,
       corridor_name, direction, route_km, od_km
FROM paired LEFT JOIN routes USING (train_number) LEFT JOIN od_lengths USING (train_number, od)
