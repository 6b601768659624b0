SELECT corridor_name, month_start, nationality, ifnull(sum(volume), 0)::BIGINT AS passengers
FROM (
    SELECT corridor_name, date_trunc('month', train_departure_date_short)::DATE AS month_start,
           COLUMNS('^tickets_'),
           (passengers - list_sum([0, *COLUMNS('^tickets_')]))::BIGINT AS other_nationalities
    FROM daily_demand WHERE train_departure_date_short <= DATE '2024-08-06'
) UNPIVOT INCLUDE NULLS (volume FOR nationality IN (COLUMNS('^(tickets|other)_')))
GROUP BY ALL
