-- Booking operations per ticket journey and listed residency.
SELECT ticket_number, departure_date_time::DATE AS od_date, train_number, od, class,
       c.residency AS listed_residency, ifnull(c.residency, 'Not Resident') AS residency,
       min(operation_date_time) AS operation_date_time, count(*) AS operations,
       sum(if(compensation_status = 'Refunded', base_price + management_fee + payment_fee, NULL))
           ::DECIMAL(38, 6) AS amount_compensated
FROM booking_payment_detailed
LEFT JOIN code_lists c ON c.list_name = 'residency' AND c.code = document_type
GROUP BY ALL
