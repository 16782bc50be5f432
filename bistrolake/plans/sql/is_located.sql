-- Whether the coordinates of a row can be used for distances.
abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
