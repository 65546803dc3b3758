"""The data catalog: assets and their columns, quality snapshots and lineage."""
