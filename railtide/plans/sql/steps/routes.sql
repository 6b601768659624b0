-- uses: train_distances
SELECT train_number, corridor_name, direction, od_km AS route_km
FROM train_distances
QUALIFY row_number() OVER (
    PARTITION BY train_number ORDER BY od_km DESC NULLS LAST, od_name, parity_digit) = 1
