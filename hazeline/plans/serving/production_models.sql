-- The version that each station should serve, and the one it can.
SELECT m.station_id,
       last(m.model_version ORDER BY m.promoted_at, m.model_version)
           FILTER (m.promoted_at IS NOT NULL) AS production_version,
       last(s.model_version ORDER BY s.promoted_at NULLS FIRST, s.model_version) AS serving_version,
       max(s.promoted_at) AS serving_since, serving_version IS NOT NULL AS model_loaded
FROM served_models m LEFT JOIN ${servable_models} s USING (model_id)
GROUP BY m.station_id
