-- uses: journeys
SELECT *,
       count(*) OVER (PARTITION BY ticket_number, od_date, train_number, od, class) > 1 AS split_journey
FROM journeys
