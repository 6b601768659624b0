-- Tickets of trains that ran, copies merged, with list price and profile discount.
SELECT t.* EXCLUDE (base_price, management_fee, payment_fee, penalty_tariff),
       (SELECT max(p.price) FROM fares_prices p
        WHERE p.price_set = 'A' AND p.class = t.class AND p.od = t.od
          AND p.price_level = t.price_level
          AND t.train_departure_date_short BETWEEN p.trip_date_from AND p.trip_date_to
       ) AS standard_price,
       (SELECT CASE t.class WHEN 'Economy' THEN economy_discount
                            WHEN 'Business' THEN business_discount END
        FROM code_lists WHERE list_name = 'profiles' AND code = t.profile) AS discount,
       base_price, management_fee, payment_fee, penalty_tariff
FROM (
    SELECT ticket_number, train_departure_date_short, departure_date, train_number, od, class,
           profile, sales_channel, nationality, validating_time, ifnull(groupyn, 'No') AS groupyn,
           c.price_level, ifnull(c.promo_price, 'N') AS promo_price,
           max(COLUMNS('^(base_price|management_fee|payment_fee|penalty_tariff)$'))
    FROM train_list LEFT JOIN code_lists c ON c.list_name = 'fares' AND c.code = tariff
    WHERE compensation_type IS DISTINCT FROM 'Canceled Train'
    GROUP BY ALL
) t
