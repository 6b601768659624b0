-- uses: valued_tickets, journeys
WITH trips AS (
    SELECT train_departure_date_short, ticket_number, departure_date, train_number, od, class,
           max(epoch(departure_date - operation_date_time)) / 3600 AS hours
    FROM valued_tickets LEFT JOIN journeys USING (ticket_number, od_date, train_number, od, class)
    GROUP BY ALL
)
SELECT train_departure_date_short,
       CASE WHEN hours IS NULL THEN 'unknown' WHEN hours < 1 THEN 'under_1h'
            WHEN hours < 6 THEN '1_6h' WHEN hours < 12 THEN '6_12h' WHEN hours < 24 THEN '12_24h'
            WHEN hours < 48 THEN '24_48h' WHEN hours < 72 THEN '48_72h'
            WHEN hours < 168 THEN '72_168h' WHEN hours < 336 THEN '168_336h'
            ELSE 'from_336h' END AS band,
       count(*) AS trips
FROM trips GROUP BY ALL
