-- uses: demand
SELECT corridor_name, train_departure_date_short, place::INT AS trend,
       round(sin(angle), 9) AS sin_1, round(cos(angle), 9) AS cos_1,
       round(sin(2 * angle), 9) AS sin_2, round(cos(2 * angle), 9) AS cos_2,
       round(sin(3 * angle), 9) AS sin_3, round(cos(3 * angle), 9) AS cos_3,
       round(sin(4 * angle), 9) AS sin_4, round(cos(4 * angle), 9) AS cos_4,
       round(sin(5 * angle), 9) AS sin_5, round(cos(5 * angle), 9) AS cos_5
FROM (SELECT *, 2 * pi() * (dayofyear(day) - 1) / dayofyear(make_date(year(day), 12, 31)) AS angle
      FROM demand)
