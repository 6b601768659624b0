SELECT corridor_name, train_departure_date_short, train_year, train_week_num, number_of_services,
       weekly_services
FROM daily_demand
JOIN (SELECT corridor_name, train_year, train_week_num,
             ifnull(sum(number_of_services), 0)::BIGINT AS weekly_services
      FROM daily_demand GROUP BY ALL HAVING count(*) = 7) USING (corridor_name, train_year, train_week_num)
