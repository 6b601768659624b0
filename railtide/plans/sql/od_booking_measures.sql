-- uses: valued_tickets, journeys
SELECT train_departure_date_short, train_number, class, od, count(*) AS total_occupancy,
       count() FILTER (residency = 'Resident') AS residents,
       count(nullif(residency, 'Resident')) AS non_residents,
       count() FILTER (hours < 1) AS tickets_less_one_hour,
       count() FILTER (hours BETWEEN 1 AND 5) AS tickets_between_1_and_6_hours,
       count() FILTER (hours BETWEEN 6 AND 11) AS tickets_between_6_and_12_hours,
       count() FILTER (hours BETWEEN 12 AND 23) AS tickets_between_12_and_24_hours,
       count() FILTER (hours BETWEEN 24 AND 47) AS tickets_between_24_and_48_hours,
       count() FILTER (hours BETWEEN 48 AND 71) AS tickets_between_48_and_72_hours,
       count() FILTER (hours BETWEEN 72 AND 167) AS tickets_between_72_hours_and_1_week,
       count(*) - count(hours) AS tickets_without_operation_date_time,
       count() FILTER (hours BETWEEN 168 AND 335) AS tickets_between_1_and_2_weeks,
       count() FILTER (hours >= 336) AS tickets_more_than_2_weeks,
       sum(amount_compensated) AS total_amount_compensated
FROM (
    SELECT *, floor(epoch(departure_date - operation_date_time) / 3600) AS hours
    FROM valued_tickets LEFT JOIN journeys USING (ticket_number, od_date, train_number, od, class)
)
GROUP BY ALL
