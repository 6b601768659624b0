-- uses: valued_tickets, journeys, offer, quotas, train_dates
-- The class metrics. Counts (n_) and amounts (sum_) are taken per od, and then added up per class.
WITH bounds AS (
    SELECT min(train_departure_date_short) AS first_day, max(train_departure_date_short) AS last_day
    FROM train_list
), booked AS (
    SELECT *, epoch(departure_date - operation_date_time) / 3600 AS hours
    FROM valued_tickets
    LEFT JOIN (SELECT journeys.* FROM journeys, bounds WHERE od_date BETWEEN first_day AND last_day)
        USING (ticket_number, od_date, train_number, od, class)
), sales AS (
    SELECT train_departure_date_short, train_number, class, od,
           count() FILTER (profile <> 'Infant') AS seated,
           count() AS n_total_occupancy,
           count() FILTER (tier = 'Minimum' AND promo_price <> 'Y') AS n_minimum_tickets,
           count() FILTER (tier = 'Minimum' AND promo_price = 'Y') AS n_minimum_tickets_promo,
           count() FILTER (tier = 'Intermediate' AND promo_price <> 'Y') AS n_intermediate_tickets,
           count() FILTER (tier = 'Intermediate' AND promo_price = 'Y') AS n_intermediate_tickets_promo,
           count() FILTER (tier = 'Maximum' AND promo_price <> 'Y') AS n_maximum_tickets,
           count() FILTER (tier = 'Maximum' AND promo_price = 'Y') AS n_maximum_tickets_promo,
           count() FILTER (validating_time IS NULL) AS n_no_shown,
           count() FILTER (residency = 'Resident') AS n_residents,
           count() FILTER (residency <> 'Resident') AS n_non_residents,
           count() FILTER (groupyn <> 'Yes' OR (sales_channel = 'OTA' AND profile <> 'Infant')) AS n_individuals,
           count() FILTER (groupyn = 'Yes' AND sales_channel <> 'OTA') AS n_groups,
           count() FILTER (profile = 'Adult') AS n_tickets_adult,
           count() FILTER (profile = 'Children') AS n_tickets_children,
           count() FILTER (profile = 'Infant') AS n_tickets_infant,
           count() FILTER (profile = 'Carer Adult') AS n_tickets_carer_adult,
           count() FILTER (profile = 'Carer Children') AS n_tickets_carer_children,
           count() FILTER (profile = 'PRM Adult') AS n_tickets_prm_adult,
           count() FILTER (profile = 'PRM Children') AS n_tickets_prm_children,
           count() FILTER (sales_channel = 'APP_A') AS n_tickets_app_android,
           count() FILTER (sales_channel = 'APP_I') AS n_tickets_app_ios,
           count() FILTER (sales_channel = 'CCS') AS n_tickets_app_ccs,
           count() FILTER (sales_channel = 'CRM') AS n_tickets_app_crm,
           count() FILTER (sales_channel = 'OTA') AS n_tickets_app_ota,
           count() FILTER (sales_channel = 'TOM') AS n_tickets_app_tom,
           count() FILTER (sales_channel = 'TVM') AS n_tickets_app_tvm,
           count() FILTER (sales_channel = 'WEB') AS n_tickets_app_web,
           count() FILTER (hours < 1) AS n_tickets_less_one_hour,
           count() FILTER (hours >= 1 AND hours < 6) AS n_tickets_between_1_and_6_hours,
           count() FILTER (hours >= 6 AND hours < 12) AS n_tickets_between_6_and_12_hours,
           count() FILTER (hours >= 12 AND hours < 24) AS n_tickets_between_12_and_24_hours,
           count() FILTER (hours >= 24 AND hours < 48) AS n_tickets_between_24_and_48_hours,
           count() FILTER (hours >= 48 AND hours < 72) AS n_tickets_between_48_and_72_hours,
           count() FILTER (hours >= 72 AND hours < 168) AS n_tickets_between_72_hours_and_1_week,
           count() FILTER (hours IS NULL) AS n_tickets_without_operation_date_time,
           count() FILTER (hours >= 168 AND hours < 336) AS n_tickets_between_1_and_2_weeks,
           count() FILTER (hours >= 336) AS n_tickets_more_than_2_weeks,
           count() FILTER (nationality = 'SA') AS n_tickets_saudi,
           count() FILTER (nationality = 'EG') AS n_tickets_egyptian,
           count() FILTER (nationality = 'PK') AS n_tickets_pakistani,
           count() FILTER (nationality = 'IN') AS n_tickets_indian,
           count() FILTER (nationality = 'YE') AS n_tickets_yemeni,
           count() FILTER (nationality = 'ID') AS n_tickets_indonesian,
           count() FILTER (nationality = 'JO') AS n_tickets_jordanian,
           count() FILTER (nationality = 'US') AS n_tickets_usa,
           count() FILTER (nationality = 'GB') AS n_tickets_britain,
           sum(paid) FILTER (tier = 'Minimum') AS sum_minimum_revenue,
           sum(paid) FILTER (tier = 'Intermediate') AS sum_intermediate_revenue,
           sum(paid) FILTER (tier = 'Maximum') AS sum_maximum_revenue,
           sum(paid) FILTER (tier = 'None') AS sum_no_level_revenue,
           sum(full_value) FILTER (tier = 'Minimum') AS sum_minimum_standard_price,
           sum(full_value) FILTER (tier = 'Intermediate') AS sum_intermediate_standard_price,
           sum(full_value) FILTER (tier = 'Maximum') AS sum_maximum_standard_price,
           sum(full_value) FILTER (tier = 'None') AS sum_no_level_standard_price,
           sum(base_price) AS sum_total_base_price,
           sum(fees) AS sum_total_fees,
           sum(penalty_tariff) AS sum_total_penalties,
           sum(paid) + sum(penalty_tariff) AS sum_total_amount_wo_vat,
           sum(amount_compensated) AS sum_total_amount_compensated
    FROM booked GROUP BY 1, 2, 3, 4
), classes AS (
    SELECT train_departure_date_short, train_number, planned_time, class, corridor_name, direction,
           route_km, max(composition) AS composition,
           sum(COLUMNS('^n_(.*)'))::BIGINT AS "\1",
           sum(COLUMNS('^sum_(.*)'))::DECIMAL(38, 6) AS "\1",
           sum(seated * od_km)::DECIMAL(38, 6) AS passengers_km,
           max(quota) FILTER (n_total_occupancy > 0 AND od_km = route_km) AS quota_long_route,
           max(quota) FILTER (n_total_occupancy > 0 AND od_km < route_km) AS quota_short_routes,
           max(seated) FILTER (od_km = route_km) AS tickets_long_route,
           max(seated) FILTER (od_km < route_km) AS tickets_short_routes
    FROM (SELECT offer.* FROM offer, bounds
          WHERE train_departure_date_short BETWEEN first_day AND last_day)
    LEFT JOIN sales USING (train_departure_date_short, train_number, class, od)
    LEFT JOIN (SELECT quotas.* FROM quotas, bounds WHERE od_date BETWEEN first_day AND last_day + 1)
        USING (od_date, od, train_number, class)
    GROUP BY ALL
)
SELECT train_departure_date_short, train_number, departure_time AS train_time, class, corridor_name,
       direction, route_km, train_week_day, train_week_num, train_year, total_occupancy,
       minimum_tickets, minimum_tickets_promo, intermediate_tickets, intermediate_tickets_promo,
       maximum_tickets, maximum_tickets_promo, no_shown, residents, non_residents, individuals, groups,
       total_base_price, total_fees, total_penalties, total_amount_wo_vat, total_amount_compensated,
       composition::BIGINT * if(class = 'Economy', 304, 113) AS available_seats, passengers_km,
       composition, comparable_day, (available_seats * route_km)::DECIMAL(38, 6) AS seats_km,
       minimum_revenue, intermediate_revenue, maximum_revenue, no_level_revenue, minimum_standard_price,
       intermediate_standard_price, maximum_standard_price, no_level_standard_price,
       tickets_adult, tickets_children, tickets_infant, tickets_carer_adult, tickets_carer_children,
       tickets_prm_adult, tickets_prm_children, tickets_app_android, tickets_app_ios, tickets_app_ccs,
       tickets_app_crm, tickets_app_ota, tickets_app_tom, tickets_app_tvm, tickets_app_web,
       tickets_less_one_hour, tickets_between_1_and_6_hours, tickets_between_6_and_12_hours,
       tickets_between_12_and_24_hours, tickets_between_24_and_48_hours, tickets_between_48_and_72_hours,
       tickets_between_72_hours_and_1_week, tickets_without_operation_date_time,
       tickets_between_1_and_2_weeks, tickets_more_than_2_weeks, tickets_saudi, tickets_egyptian,
       tickets_pakistani, tickets_indian, tickets_yemeni, tickets_indonesian, tickets_jordanian, tickets_usa,
       tickets_britain,
       day_category, quota_long_route, quota_short_routes, tickets_long_route, tickets_short_routes
FROM classes
JOIN train_dates USING (train_departure_date_short)
LEFT JOIN train_departure_times USING (train_number)
