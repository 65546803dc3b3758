"""Data lineage: store the edges between assets, and derive downstream impact and rebuild order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.graph import (
    condense,
    topological_depths,
    shortest_paths,
    strongly_connected_components,
    assign_vertex_ids,
)
from hazeline.operators.ranking import deduplicate_keep_first
from hazeline.operators.reuse import checkpointed
from hazeline.operators.skew import lookup_join
from hazeline.sources.inputs import read_input
from hazeline.sources.store import Store, TableSpec

EDGE_KEYS = ["source_asset", "target_asset"]

LINEAGE = TableSpec(
    "catalog_lineage",
    "source_asset string, target_asset string, id bigint, transform_note string, created_at timestamp_ntz",
    key=tuple(EDGE_KEYS),
)


def find_downstream_assets(lineage_df: DataFrame) -> DataFrame:
    """Pair each asset with every other asset directly or transitively downstream, with the shortest path's ``hops``."""
    return shortest_paths(_edges(lineage_df)).toDF("asset", "downstream_asset", "hops")


def compute_rebuild_waves(lineage_df: DataFrame) -> DataFrame:
    """Return each asset's strongly connected component and the ``wave`` in which that component can be rebuilt."""
    vertices_df, edges_df = assign_vertex_ids(_edges(lineage_df))
    components_df = strongly_connected_components(edges_df)
    members_df = vertices_df.join(components_df, "vertex")
    self_loops_df = edges_df.where(F.col("source") == F.col("target")).toDF(
        "vertex", "loop"
    )
    groups_df = (
        members_df.join(self_loops_df, "vertex", "left")
        .groupBy("component")
        .agg(
            F.min("name").alias("group_name"),
            F.count("*").alias("group_size"),
            ((F.count("*") > 1) | (F.count("loop") > 0)).alias("circular"),
        )
    )
    waves_df = topological_depths(condense(edges_df, components_df)).toDF(
        "component", "wave"
    )
    group_waves_df = checkpointed(groups_df.join(waves_df, "component", "left"))
    return lookup_join(
        members_df, group_waves_df, ["component"], spread_by="vertex"
    ).select(
        F.col("name").alias("asset"),
        "group_name",
        "group_size",
        "circular",
        F.zeroifnull("wave").alias("wave"),
    )


def load_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new lineage edges, keeping the first of any duplicates, and return all edges with their count in this load."""
    incoming_df = read_input(spark, data_dir, "catalog_lineage")
    table = Store(spark, out_dir)[LINEAGE]
    table.insert_absent(deduplicate_keep_first(incoming_df, EDGE_KEYS, "id"))
    edge_counts_df = incoming_df.groupBy(*EDGE_KEYS).agg(
        F.count("*").alias("times_offered")
    )
    return (
        table.read()
        .join(edge_counts_df, EDGE_KEYS, "left")
        .fillna({"times_offered": 0})
    )


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each asset's downstream assets and their hop counts, to assess the impact of a broken feed."""
    return find_downstream_assets(read_input(spark, data_dir, "catalog_lineage"))


def lineage_refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort the assets into sequential rebuild waves, and flag circular dependencies."""
    return compute_rebuild_waves(read_input(spark, data_dir, "catalog_lineage"))


def _edges(lineage_df: DataFrame) -> DataFrame:
    return lineage_df.select(*EDGE_KEYS).toDF("source", "target")
