-- Calendar facts of every sold or planned train date.
SELECT day AS train_departure_date_short, strftime(day, '%a') AS train_week_day,
       ifnull(week_num, 0) AS train_week_num, ifnull(week_year, 0) AS train_year,
       comparable_day, ifnull(category, 'No info') AS day_category
FROM (SELECT train_departure_date_short AS day FROM train_list
      UNION SELECT train_date FROM composition_full)
LEFT JOIN operating_weeks ON day BETWEEN date_from AND date_to
LEFT JOIN calendar_days ON day = calendar_day
QUALIFY row_number() OVER (PARTITION BY day ORDER BY date_from DESC) = 1
