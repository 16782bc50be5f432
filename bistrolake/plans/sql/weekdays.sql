SELECT
    unnest(range(7)) AS day,
    unnest([
        'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'
    ]) AS day_name
