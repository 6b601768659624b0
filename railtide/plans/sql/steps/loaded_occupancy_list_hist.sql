-- uses: row_outcomes
SELECT * FROM (
    SELECT unnest(cast_to_type(to_json(cell), (
               SELECT o FROM (SELECT * EXCLUDE (data_date) FROM occupancy_list_hist) o LIMIT 1))),
           drop_date AS data_date, drop_date
    FROM row_outcomes WHERE report = 'Occupancy' AND outcome = 'loaded'
    UNION ALL BY NAME SELECT * FROM occupancy_list_hist
)
QUALIFY rank() OVER (PARTITION BY od_date, data_date ORDER BY drop_date NULLS LAST) = 1
