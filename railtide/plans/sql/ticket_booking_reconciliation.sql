WITH sides AS (
    SELECT ticket_number, departure_date::DATE AS od_date, train_number, od, class,
           'train_list' AS found_in, count(*) AS row_count
    FROM train_list GROUP BY ALL
    UNION ALL
    SELECT ticket_number, departure_date_time::DATE, train_number, od, class,
           'booking_payment_detailed', count(*)
    FROM booking_payment_detailed GROUP BY ALL
)
SELECT *, count(DISTINCT found_in) OVER (PARTITION BY ticket_number) = 2 AS ticket_known
FROM sides
QUALIFY count(*) OVER (PARTITION BY ticket_number, od_date, train_number, od, class) = 1
