-- uses: body_cells
SELECT drop_date, file_name, sheet_no, row_no, report,
       ifnull(string_agg(column_name, ',' ORDER BY slot) FILTER (cell IS NULL), '') AS empty_columns,
       ifnull(string_agg(column_name, ',' ORDER BY slot) FILTER (cell IS NOT NULL), '')
           AS unreadable_columns
FROM body_cells WHERE mandatory AND NOT good GROUP BY ALL
