"""Assign rows to duplicate groups using the connected components of their values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.bounded import broadcast_if_small
from casemart.operators.components import connected_components
from casemart.operators.skew import lookup_join


def with_component(
    members: DataFrame, edges: DataFrame, node_col: str, id_col: str
) -> DataFrame:
    """Add ``component_id`` to ``members``: the minimum ``id_col`` among rows whose ``node_col`` values are equal
    or connected by ``edges`` (``a``, ``b``). A row with a null node forms its own component.
    """
    components = connected_components(edges).select(
        F.col("node").alias(node_col), "component"
    )
    assigned = lookup_join(members, broadcast_if_small(components), [node_col], "left")
    assigned = assigned.withColumn("component", F.coalesce("component", node_col))
    min_ids = assigned.groupBy("component").agg(
        F.min(id_col).alias("component_id"), F.count("*").alias("rows")
    )
    duplicate_groups = broadcast_if_small(
        min_ids.filter("rows > 1 AND component IS NOT NULL").drop("rows")
    )
    labelled = lookup_join(assigned, duplicate_groups, ["component"], "left").drop(
        "component"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", id_col))
