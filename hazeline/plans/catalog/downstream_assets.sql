-- Everything that can be reached from each asset, by breadth-first search.
WITH RECURSIVE edges AS (
    SELECT DISTINCT source_asset, target_asset FROM catalog_lineage WHERE source_asset <> target_asset
),
reached (asset, downstream_asset, hops) USING KEY (asset, downstream_asset) AS (
    SELECT source_asset, target_asset, 1 FROM edges
    UNION ALL
    SELECT DISTINCT reached.asset, target_asset, reached.hops + 1
    FROM reached
    JOIN edges ON reached.downstream_asset = source_asset AND reached.asset <> target_asset
    ANTI JOIN recurring.reached known ON known.asset = reached.asset AND known.downstream_asset = target_asset
)
SELECT * FROM reached
