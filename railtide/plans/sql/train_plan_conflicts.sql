WITH trains AS (
    SELECT day AS train_departure_date_short, lpad(train_number, 5, '0') AS padded,
           count() FILTER (sold) AS ticket_rows,
           count(DISTINCT (train_number, train_time)) FILTER (sold IS NULL) AS plan_entries,
           count(DISTINCT composition) AS compositions
    FROM (SELECT train_departure_date_short AS day, train_number, true AS sold FROM train_list
          UNION ALL BY NAME SELECT train_date AS day, * FROM composition_full)
    GROUP BY ALL
)
SELECT train_departure_date_short, padded AS train_number,
       CASE WHEN plan_entries = 0 THEN 'not_planned' WHEN plan_entries > 1 THEN 'planned_twice'
            WHEN compositions > 1 THEN 'composition_differs' WHEN compositions = 0 THEN 'no_composition'
            WHEN ticket_rows = 0 THEN 'not_sold' END AS problem,
       ticket_rows, plan_entries, compositions
FROM trains WHERE problem IS NOT NULL
