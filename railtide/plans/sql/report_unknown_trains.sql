-- uses: row_outcomes
SELECT drop_date, file_name, sheet_no, cell['train_number'] AS train_number,
       cell['train_number'] IN (SELECT t.train_number FROM train_departure_times t) AS listed,
       count(*) AS train_rows, sheet_rows
FROM (SELECT *, count(*) OVER (PARTITION BY drop_date, file_name, sheet_no) AS sheet_rows
      FROM row_outcomes WHERE report = 'Train List' AND accepted)
WHERE train_hour IS NULL GROUP BY 1, 2, 3, 4, 5, 7
