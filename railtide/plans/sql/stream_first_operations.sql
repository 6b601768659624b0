SELECT ticket_number, min(b.operation_date_time) AS operation_date_time,
       min(b.operation_date_time)::DATE AS operation_date,
       max(b.operation_date_time) AS last_operation_date_time, count(*) AS operations,
       sum(if(compensation_status = 'Refunded', base_price + management_fee + payment_fee, NULL))
           ::DECIMAL(38, 6) AS amount_compensated
FROM booking_payment_detailed b GROUP BY 1
