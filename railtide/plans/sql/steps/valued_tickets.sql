-- uses: tickets
-- Tickets with what they paid and what they would have paid without promotions.
SELECT *, departure_date::DATE AS od_date,
       if(price_level IN ('Minimum', 'Intermediate', 'Maximum'), price_level, 'None') AS tier,
       (management_fee + payment_fee)::DECIMAL(38, 6) AS fees,
       base_price + fees AS paid,
       standard_price::DECIMAL(28, 2) * discount AS listed,
       CASE WHEN listed IS NOT NULL THEN greatest(listed, base_price) + fees
            WHEN tier = 'None' THEN paid END AS full_value
FROM tickets
