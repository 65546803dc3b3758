-- Each station's most recently measured reading.
SELECT * FROM ${routed_readings} QUALIFY measured_at = max(measured_at) OVER (PARTITION BY station_id)
