SELECT a.corridor_name, a.train_departure_date_short, comparable_day, a.passengers,
       b.passengers AS comparable_passengers, a.revenue, b.revenue AS comparable_revenue,
       a.passengers / nullif(b.passengers, 0) - 1 AS passenger_growth,
       a.revenue / nullif(b.revenue, 0) - 1 AS revenue_growth
FROM daily_demand a
LEFT JOIN calendar_days ON calendar_day = a.train_departure_date_short
LEFT JOIN daily_demand b
       ON b.corridor_name = a.corridor_name AND b.train_departure_date_short = comparable_day
