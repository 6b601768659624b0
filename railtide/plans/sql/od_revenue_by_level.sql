-- uses: valued_tickets
SELECT train_departure_date_short, train_number, class, od,
       sum(base_price)::DECIMAL(38, 6) AS total_base_price, sum(fees) AS total_fees,
       sum(penalty_tariff)::DECIMAL(38, 6) AS total_penalties,
       sum(paid) + total_penalties AS total_amount_wo_vat,
       sum(paid) FILTER (tier = 'Minimum') AS minimum_revenue,
       sum(paid) FILTER (tier = 'Intermediate') AS intermediate_revenue,
       sum(paid) FILTER (tier = 'Maximum') AS maximum_revenue,
       sum(paid) FILTER (tier = 'None') AS no_level_revenue,
       sum(full_value) FILTER (tier = 'Minimum') AS minimum_standard_price,
       sum(full_value) FILTER (tier = 'Intermediate') AS intermediate_standard_price,
       sum(full_value) FILTER (tier = 'Maximum') AS maximum_standard_price,
       sum(full_value) FILTER (tier = 'None') AS no_level_standard_price
FROM valued_tickets GROUP BY 1, 2, 3, 4
