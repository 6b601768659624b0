SELECT column_name, code, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM train_list) AS share,
       min(train_departure_date_short) AS first_date, max(train_departure_date_short) AS last_date
FROM train_list UNPIVOT INCLUDE NULLS (
    code FOR column_name IN (class, tariff, profile, sales_channel, nationality, groupyn, compensation_type))
GROUP BY 1, 2
