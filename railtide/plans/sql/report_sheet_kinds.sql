-- uses: sheet_headers
SELECT drop_date, file_name, sheet_no, report, header_row,
       count() FILTER (row_no > header_row) AS body_rows
FROM report_rows LEFT JOIN sheet_headers USING (drop_date, file_name, sheet_no)
GROUP BY ALL
