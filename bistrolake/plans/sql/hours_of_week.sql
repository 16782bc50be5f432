SELECT day::INT AS day, hour::INT AS hour_of_day, hour * 3600 AS at_time
FROM range(7) AS days (day), range(24) AS hours (hour)
