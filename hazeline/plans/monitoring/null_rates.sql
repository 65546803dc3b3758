-- Per station, the share of stored readings that lack each particle mass, in percent to two places.
SELECT station_id, count(*) AS total_rows,
       (20000 * (total_rows - count(pm25)) + total_rows) // (2 * total_rows) / 1e2 AS pm25_null_pct,
       (20000 * (total_rows - count(pm10)) + total_rows) // (2 * total_rows) / 1e2 AS pm10_null_pct,
       (20000 * (total_rows - count(pm1)) + total_rows) // (2 * total_rows) / 1e2 AS pm1_null_pct,
       max(measured_at) AS last_reading, count(pm1 + pm10 + pm25) AS complete_rows
FROM ${finite_readings}
GROUP BY station_id
