-- Each listing with every full hour of the week at which it is open.
SELECT DISTINCT id, day, hour_of_day
FROM {{usable_periods}} JOIN {{hours_of_week}} ON {{covers_carried}}
