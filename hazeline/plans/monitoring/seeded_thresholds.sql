-- The operator's alert levels, completed with the defaults.
SELECT *, false AS inserted FROM thresholds
UNION ALL
SELECT *, true
FROM (VALUES ('pm1', 10, 25, 'µg/m³'), ('pm10', 45, 75, 'µg/m³'), ('pm25', 15, 35, 'µg/m³'), ('rh', 80, 95, '%'),
             ('temperature', 35, 40, '°C'), ('pm003', 500, 1000, 'particles/cm³')
     ) defaults (parameter, warning_level, danger_level, units)
WHERE parameter NOT IN (SELECT parameter FROM thresholds)
