-- uses: train_dates
SELECT *
FROM (SELECT train_departure_date_short, lpad(train_number, 5, '0') AS train_number,
             count(*) AS ticket_rows FROM train_list GROUP BY ALL)
JOIN train_dates USING (train_departure_date_short)
