-- uses: loaded_train_list
SELECT drop_date, ticket_number, booking_code, departure_date, train_departure_date_short,
       train_number, od, class, seat_number, tariff, status, base_price, operation_amount,
       penalty_tariff, validating_time
FROM loaded_train_list
