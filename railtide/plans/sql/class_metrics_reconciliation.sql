-- uses: tickets, class_figures
SELECT train_departure_date_short, train_number, ticket_rows, cancelled_rows,
       ifnull(COLUMNS('^(tickets|lost_by_number|lost_by_class|lost_revenue)$'), 0),
       ifnull(reported, 0) - ifnull(tickets - lost_by_number - lost_by_class, 0) AS counted_again,
       ifnull(reported, 0) AS reported_passengers, ifnull(unrouted, 0) AS without_corridor
FROM (
    SELECT train_departure_date_short, lpad(train_number, 5, '0') AS train_number, count() AS ticket_rows,
           count() FILTER (compensation_type = 'Canceled Train') AS cancelled_rows
    FROM train_list GROUP BY 1, 2)
NATURAL LEFT JOIN (
    SELECT train_departure_date_short, lpad(train_number, 5, '0') AS train_number, count() AS tickets,
           count() FILTER (length(train_number) <> 5) AS lost_by_number,
           count() FILTER (length(train_number) = 5 AND class NOT IN ('Economy', 'Business')) AS lost_by_class,
           sum(base_price::DECIMAL(38, 6) + management_fee + payment_fee)
               FILTER (length(train_number) <> 5 OR class NOT IN ('Economy', 'Business')) AS lost_revenue
    FROM tickets GROUP BY 1, 2)
NATURAL LEFT JOIN (
    SELECT train_departure_date_short, train_number, sum(total_occupancy)::BIGINT AS reported,
           (sum(total_occupancy) FILTER (corridor_name IS NULL))::BIGINT AS unrouted
    FROM class_figures GROUP BY 1, 2)
