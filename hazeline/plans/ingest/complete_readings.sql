-- The stored readings that have all three particle masses.
SELECT * FROM ${finite_readings} WHERE pm1 IS NOT NULL AND pm10 IS NOT NULL AND pm25 IS NOT NULL
