-- uses: new_tickets
SELECT *, operation_date_time::DATE AS operation_date
FROM new_tickets
LEFT JOIN (SELECT ticket_number, min(operation_date_time) AS operation_date_time
           FROM booking_payment_detailed GROUP BY 1) USING (ticket_number)
