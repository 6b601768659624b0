-- uses: class_figures
SELECT corridor_name, train_year, train_week_num, train_departure_date_short,
       sum(total_occupancy)::BIGINT AS passengers,
       round(sum(composition) / 2)::INT AS number_of_services,
       sum(total_amount_wo_vat) AS revenue,
       sum(list_sum([0, minimum_standard_price, intermediate_standard_price,
                     maximum_standard_price, no_level_standard_price])) AS revenue_without_promotion,
       sum(passengers_km) AS passengers_km, sum(seats_km) AS seats_km, day_category,
       1 + sum(3 * (intermediate_tickets + intermediate_tickets_promo)
               + 6 * (maximum_tickets + maximum_tickets_promo))
           / sum(10 * total_occupancy) AS price_mix_ratio,
       sum(COLUMNS('^tickets_(saudi|egyptian|pakistani|indian|yemeni|indonesian|jordanian|usa|britain)$'))
           ::BIGINT,
       sum(COLUMNS('residents$'))::BIGINT
FROM class_figures
WHERE corridor_name IS NOT NULL AND train_departure_date_short <= DATE '2025-03-31'
GROUP BY ALL
