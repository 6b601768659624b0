-- uses: tickets, train_hours
SELECT train_departure_date_short - if(train_hour <= '05:00', 1, 0) AS service_date,
       train_number[:2] AS stretch, count(*) AS tickets, count(DISTINCT train_number) AS trains,
       count() FILTER (departure_date::DATE > train_departure_date_short) AS boarded_after_midnight,
       count(*) - count(train_hour) AS untimed_tickets
FROM (SELECT * REPLACE (lpad(train_number, 5, '0') AS train_number) FROM tickets)
LEFT JOIN train_hours USING (train_number)
GROUP BY ALL
