-- The banded index of every stored reading.
WITH concentrations AS (SELECT id, station_id, measured_at, pm25 AS fine, pm10 AS coarse FROM ${finite_readings})
SELECT * FROM ${banded_indices}
