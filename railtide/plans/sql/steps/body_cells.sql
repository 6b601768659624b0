-- uses: report_headings, sheet_headers
-- One row per body row and report column, with the cell and whether it is readable.
WITH stored AS (
    SELECT 'train_list' AS table_name, row_number() OVER () AS slot, * FROM (DESCRIBE train_list)
    UNION ALL SELECT 'booking_payment_detailed', row_number() OVER (), *
    FROM (DESCRIBE booking_payment_detailed)
    UNION ALL SELECT 'occupancy_list_hist', row_number() OVER (), * FROM (DESCRIBE occupancy_list_hist)
), report_columns AS (
    SELECT report, table_name, slot, column_name, column_type, headings[slot] AS heading,
           list_contains(mandatory, column_name) AS mandatory
    FROM report_headings JOIN stored USING (table_name) WHERE slot <= len(headings)
)
SELECT drop_date, file_name, sheet_no, row_no, report, table_name, slot, column_name, mandatory,
       nullif(nullif(cells[list_position(header, heading)], ''), ' ') AS cell,
       ifnull(CASE column_type
           WHEN 'VARCHAR' THEN cell IS NOT NULL
           WHEN 'INTEGER' THEN regexp_full_match(cell, '-?\d{1,9}')
           WHEN 'DECIMAL(18,2)' THEN regexp_full_match(cell, '-?\d{1,16}(\.\d\d?)?')
           ELSE strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cell
       END, false) AS good
FROM report_rows
JOIN sheet_headers USING (drop_date, file_name, sheet_no)
JOIN report_columns USING (report)
WHERE row_no > header_row
