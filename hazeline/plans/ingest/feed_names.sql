-- The feed's parameter names and the reading columns they fill.
SELECT *
FROM (VALUES ('pm1', 'pm1'), ('pm10', 'pm10'), ('pm25', 'pm25'), ('relativehumidity', 'rh'),
             ('temperature', 'temperature'), ('um003', 'pm003')) feed (parameter_name, measure)
