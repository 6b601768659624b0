-- uses: loaded_train_list, loaded_booking_payment_detailed, loaded_occupancy_list_hist
SELECT table_name, period, count(*) AS row_count, sum(amount)::DECIMAL(38, 6) AS total,
       max(drop_date) AS last_drop_date
FROM (
    SELECT 'train_list' AS table_name, departure_date::DATE AS period, operation_amount AS amount, drop_date
    FROM loaded_train_list
    UNION ALL SELECT 'booking_payment_detailed', operation_date_time::DATE, operation_amount, drop_date
    FROM loaded_booking_payment_detailed
    UNION ALL SELECT 'occupancy_list_hist', od_date, ticket_reserved, drop_date
    FROM loaded_occupancy_list_hist
)
GROUP BY ALL
