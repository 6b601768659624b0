-- uses: sheet_headers, row_outcomes
SELECT drop_date, report, count(DISTINCT (file_name, sheet_no)) AS sheets,
       sheets - count(DISTINCT (file_name, sheet_no)) FILTER (accepted AND NOT blocked) AS failed_sheets,
       count(outcome) AS body_rows, count() FILTER (outcome = 'rejected') AS rejected_rows,
       count() FILTER (outcome = 'blocked') AS blocked_rows,
       count() FILTER (outcome = 'duplicate') AS duplicate_rows,
       count() FILTER (outcome = 'loaded') AS loaded_rows,
       count(DISTINCT day) FILTER (outcome = 'loaded') AS loaded_days
FROM sheet_headers LEFT JOIN row_outcomes USING (drop_date, file_name, sheet_no, report)
GROUP BY 1, 2
