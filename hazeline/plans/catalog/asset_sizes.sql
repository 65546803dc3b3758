-- The size and the newest time of every asset once the message log has been worked off.
WITH enlarged AS MATERIALIZED ${enlarged_readings},
routed AS MATERIALIZED ${routed_readings},
made AS (WITH processed_readings AS (SELECT * FROM enlarged) SELECT predicted_at FROM ${prediction_ledger}),
summaries AS (WITH processed_readings AS (SELECT * FROM enlarged) SELECT last_at FROM ${block_metrics})
SELECT 'raw_data' AS asset_name, count(*) AS row_count, max(appended_at) AS newest_at FROM raw_messages
UNION ALL SELECT 'processed_data', count(*), max(measured_at) FROM routed WHERE route = 'clean'
UNION ALL SELECT 'anomalies_topic', count(*), max(measured_at) FROM routed WHERE route = 'anomalous'
UNION ALL SELECT 'anomalies', count(*), max(measured_at) FROM routed WHERE route = 'anomalous'
UNION ALL SELECT 'processed_readings', count(*), max(measured_at) FROM enlarged
UNION ALL SELECT 'metrics_batch', count(*), max(last_at) FROM summaries
UNION ALL SELECT 'thresholds', count(*), NULL FROM ${seeded_thresholds}
UNION ALL SELECT 'training_log', count(*), max(trained_at) FROM training_log
UNION ALL SELECT 'next_step', count(*), max(promoted_at) FROM served_models
UNION ALL SELECT 'predictions', count(*), max(predicted_at)
FROM (SELECT predicted_at FROM predictions UNION ALL SELECT predicted_at FROM made)
