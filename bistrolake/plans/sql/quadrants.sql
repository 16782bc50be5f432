SELECT *
FROM (VALUES (0, 1, 1), (1, 1, -1), (2, -1, 1), (3, -1, -1)) AS signs (quadrant, north, east)
