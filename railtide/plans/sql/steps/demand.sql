-- The daily frame with its price ratio, a short name for its date, and each row's position.
SELECT *, train_departure_date_short AS day,
       (revenue * 100)::DOUBLE / nullif((revenue_without_promotion * 100)::DOUBLE, 0) AS price_ratio,
       row_number() OVER (PARTITION BY corridor_name ORDER BY day) AS place
FROM daily_demand
