-- uses: row_outcomes
WITH typed AS (
    SELECT drop_date,
           unnest(cast_to_type(to_json(cell), (SELECT b FROM booking_payment_detailed b LIMIT 1)))
    FROM row_outcomes WHERE report = 'Booking Payment Detailed' AND outcome = 'loaded'
)
SELECT * FROM (
    SELECT * REPLACE (date_trunc('minute', operation_date_time) AS operation_date_time,
                      date_trunc('minute', departure_date_time) AS departure_date_time,
                      date_trunc('minute', arrival_date_time) AS arrival_date_time)
    FROM typed
    UNION ALL BY NAME SELECT * FROM booking_payment_detailed
)
QUALIFY rank() OVER (PARTITION BY operation_date_time::DATE ORDER BY drop_date DESC NULLS LAST) = 1
