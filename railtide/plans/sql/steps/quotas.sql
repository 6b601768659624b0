-- The newest snapshot with seats allotted.
SELECT od_date, od, train_number, class, quota_configuration AS quota, ticket_reserved, data_date,
       count(*) OVER (PARTITION BY od_date, od, train_number, class) AS snapshots
FROM occupancy_list_hist
WHERE quota_configuration > 0
QUALIFY row_number() OVER (
    PARTITION BY od_date, od, train_number, class
    ORDER BY data_date DESC NULLS FIRST, quota DESC, ticket_reserved DESC) = 1
