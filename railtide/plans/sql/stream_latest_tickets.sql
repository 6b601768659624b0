SELECT ticket_number, departure_date, validating_time, base_price, train_number, od, class,
       count(*) OVER (PARTITION BY ticket_number) - 1 AS dropped_rows
FROM train_list
QUALIFY row_number() OVER (
    PARTITION BY ticket_number
    ORDER BY departure_date DESC, validating_time DESC NULLS LAST, base_price DESC,
             train_number DESC, od DESC, class DESC) = 1
