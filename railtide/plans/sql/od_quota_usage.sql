-- uses: tickets, quotas, routes, od_lengths
SELECT od_date, train_number, class, od,
       CASE WHEN od_km = route_km THEN 'long' WHEN od_km < route_km THEN 'short' END AS route_kind,
       seated AS tickets, quota, seated / quota AS quota_load
FROM (SELECT departure_date::DATE AS od_date, lpad(train_number, 5, '0') AS train_number, class, od,
             count(nullif(profile, 'Infant')) AS seated FROM tickets GROUP BY ALL)
LEFT JOIN quotas USING (od_date, train_number, class, od)
LEFT JOIN routes USING (train_number)
LEFT JOIN od_lengths USING (train_number, od)
