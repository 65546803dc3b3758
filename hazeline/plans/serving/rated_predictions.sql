-- The stored forecasts with their errors and indices.
WITH forecasts AS ${finite_predictions}
SELECT * EXCLUDE (model_version), model_version FROM ${rated_forecasts}
