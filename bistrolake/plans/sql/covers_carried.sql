-- Whether a period covers the moment (day, at_time), with overnight hours on the next day.
CASE WHEN is_overnight
    THEN (day_of_week = day AND at_time >= start_time)
        OR ((day_of_week + 1) % 7 = day AND at_time <= end_time)
    ELSE day_of_week = day AND at_time BETWEEN start_time AND end_time
END
