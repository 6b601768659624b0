-- uses: body_cells, train_hours
-- One row per body row, with its readable cells by column name and what the load does with it.
WITH body AS (
    SELECT drop_date, file_name, sheet_no, row_no, report, table_name,
           bool_and(good OR NOT mandatory) AS accepted,
           map_from_entries(list((column_name, if(good, cell, NULL)))) AS cell
    FROM body_cells GROUP BY ALL
), checked AS (
    SELECT body.*, train_hour,
           coalesce(cell['departure_date'], cell['operation_date_time'], cell['od_date'])[:10]::DATE AS day,
           bool_or(accepted AND report = 'Train List' AND train_hour IS NULL)
               OVER (PARTITION BY drop_date, file_name, sheet_no) AS blocked
    FROM body LEFT JOIN train_hours ON train_number = cell['train_number']
)
SELECT *, first({'file_name': file_name, 'sheet_no': sheet_no, 'row_no': row_no}) OVER rivals AS kept,
       CASE WHEN NOT accepted THEN 'rejected' WHEN blocked THEN 'blocked'
            WHEN report <> 'Booking Payment Detailed' AND row_number() OVER rivals > 1 THEN 'duplicate'
            ELSE 'loaded' END AS outcome
FROM checked
WINDOW rivals AS (
    PARTITION BY drop_date, report, accepted, blocked,
        if(report = 'Occupancy', [day::VARCHAR, cell['od'], cell['train_number'], cell['class']],
           [cell['ticket_number']])
    ORDER BY cell['departure_date'][:16] DESC, cell['ticket_reserved']::INT DESC,
        cell['quota_configuration']::INT DESC, file_name DESC, sheet_no DESC, row_no DESC)
