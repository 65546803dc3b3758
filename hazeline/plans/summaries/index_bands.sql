-- The bands of the US EPA air-quality index: category, index range, and the ranges of pm25 and pm10 in µg/m³.
SELECT *
FROM (VALUES ('Good', 0, 50, 0e0, 12e0, 0e0, 54e0),
             ('Moderate', 51, 100, 12.1e0, 35.4e0, 55e0, 154e0),
             ('Unhealthy for Sensitive Groups', 101, 150, 35.5e0, 55.4e0, 155e0, 254e0),
             ('Unhealthy', 151, 200, 55.5e0, 150.4e0, 255e0, 354e0),
             ('Very Unhealthy', 201, 300, 150.5e0, 250.4e0, 355e0, 424e0),
             ('Hazardous', 301, 500, 250.5e0, 500.4e0, 425e0, 604e0)
     ) bands (category, bottom, top, pm25_low, pm25_high, pm10_low, pm10_high)
