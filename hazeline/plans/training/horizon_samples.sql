-- The six-step samples of the CSV history.
WITH anchors AS (
    SELECT station_id, measured_at, row_number() OVER in_turn AS row_no,
           list(pm25) OVER (in_turn ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS y,
           flatten(list([pm1, pm10, pm25, rh, temperature, pm003])
                   OVER (in_turn ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)) AS x
    FROM ${exported_history}
    WINDOW in_turn AS (PARTITION BY station_id ORDER BY measured_at)
    QUALIFY row_no BETWEEN 7 AND count(*) OVER (PARTITION BY station_id) - 6
)
SELECT * EXCLUDE (y, split), y[1] AS pm25_next1, y[2] AS pm25_next2, y[3] AS pm25_next3, y[4] AS pm25_next4,
       y[5] AS pm25_next5, y[6] AS pm25_next6, split
FROM ${split_samples}
