-- The timetable's valid departure times, as HH:mm.
SELECT train_number, departure_time[:5] AS train_hour
FROM train_departure_times
WHERE strftime(try_strptime(departure_time, '%H:%M:%S'), '%H:%M:%S') = departure_time
