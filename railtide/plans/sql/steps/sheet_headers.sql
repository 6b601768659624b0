-- uses: report_headings
SELECT drop_date, file_name, sheet_no, report, row_no AS header_row, cells AS header
FROM report_rows JOIN report_headings ON [c FOR c IN cells IF c NOT IN ('', ' ')] = headings
WHERE row_no <= 50
QUALIFY row_number() OVER (PARTITION BY drop_date, file_name, sheet_no ORDER BY row_no) = 1
