-- uses: body_cells
SELECT drop_date, report, column_name, mandatory, count(*) - count(cell) AS empty_cells,
       count(cell) FILTER (NOT good) AS unreadable_cells, count() FILTER (good) AS good_cells
FROM body_cells GROUP BY ALL
