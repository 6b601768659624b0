-- uses: new_tickets
SELECT * FROM (SELECT * FROM new_tickets UNION ALL BY NAME SELECT * FROM train_list)
QUALIFY rank() OVER (PARTITION BY departure_date::DATE ORDER BY drop_date DESC NULLS LAST) = 1
