-- The first offer of each lineage edge.
SELECT source_asset, target_asset, id, transform_note, created_at, count(*) OVER edge AS times_offered
FROM catalog_lineage
WINDOW edge AS (PARTITION BY source_asset, target_asset)
QUALIFY id = min(id) OVER edge
