-- uses: row_outcomes
SELECT drop_date, file_name, sheet_no, row_no, report, kept.file_name AS kept_file_name,
       kept.sheet_no AS kept_sheet_no, kept.row_no AS kept_row_no
FROM row_outcomes WHERE outcome = 'duplicate'
