SELECT operation_date_time::DATE AS operation_date, sales_channel, count(*) AS operations,
       sum(base_price)::DECIMAL(38, 6) AS total_base_price,
       sum(management_fee + payment_fee)::DECIMAL(38, 6) AS total_fees,
       sum(penalty_tariff)::DECIMAL(38, 6) AS total_penalties,
       sum(if(compensation_status = 'Refunded', base_price + management_fee + payment_fee, NULL))
           ::DECIMAL(38, 6) AS total_amount_compensated
FROM booking_payment_detailed GROUP BY ALL
