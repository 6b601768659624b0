-- uses: train_distances
SELECT train_number, od_name AS od, max(od_km) AS od_km FROM train_distances GROUP BY ALL
