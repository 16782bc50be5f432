-- Whether a period covers the moment (day, at_time), with overnight hours on their listed day.
day_of_week = day AND CASE WHEN is_overnight
    THEN at_time >= start_time OR at_time <= end_time
    ELSE at_time BETWEEN start_time AND end_time
END
