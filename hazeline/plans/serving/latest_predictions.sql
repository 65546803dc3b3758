-- Each station's most recently stored forecast.
SELECT station_id, * EXCLUDE (station_id)
FROM ${rated_predictions}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY predicted_at DESC NULLS LAST, id DESC) = 1
