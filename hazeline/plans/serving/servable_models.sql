-- The promoted models whose coefficient lists are sound.
SELECT * FROM served_models
WHERE promoted_at IS NOT NULL AND len(pm25_coef) = 37 AND len(pm10_coef) = 37
  AND len([weight FOR weight IN pm25_coef || pm10_coef IF isfinite(weight)]) = 74
