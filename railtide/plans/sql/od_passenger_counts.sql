-- uses: tickets
SELECT train_departure_date_short, train_number, class, od, count(*) AS total_occupancy,
       count(nullif(profile, 'Infant')) AS occupancy_without_infants,
       count(*) - count(validating_time) AS no_shown,
       count() FILTER (fare = ('Minimum', false)) AS minimum_tickets,
       count() FILTER (fare = ('Minimum', true)) AS minimum_tickets_promo,
       count() FILTER (fare = ('Intermediate', false)) AS intermediate_tickets,
       count() FILTER (fare = ('Intermediate', true)) AS intermediate_tickets_promo,
       count() FILTER (fare = ('Maximum', false)) AS maximum_tickets,
       count() FILTER (fare = ('Maximum', true)) AS maximum_tickets_promo,
       count() FILTER (in_group AND NOT by_agency) AS groups,
       count() FILTER (NOT in_group OR (by_agency AND profile <> 'Infant')) AS individuals
FROM (SELECT *, (price_level, promo_price = 'Y') AS fare, groupyn = 'Yes' AS in_group,
             sales_channel = 'OTA' AS by_agency FROM tickets)
GROUP BY ALL
