"""Connected components of an edge list with integer node IDs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from txrisk.llm.frames import salted_join
from txrisk.llm.runtime import multi_step, ship_package
from txrisk.sources.storage import materialise

EDGE_SCHEMA = "node bigint, component bigint"

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges to star graphs; return the non-root nodes and their roots (the smallest ID in each component)."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        stars = find_component_roots(
            edges["node"].to_numpy(), edges["component"].to_numpy()
        )
        yield pa.record_batch(list(stars), ["node", "component"])


@multi_step
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``component``, the smallest ID connected to it.

    Each iteration contracts edges within partitions, repartitions the remaining edges by node, contracts again,
    and applies pointer jumping. No task holds much more than ``links_per_task`` edges, and the edges of a
    high-degree node are spread across tasks. Edges with a null endpoint are ignored.
    """
    ship_package(links.sparkSession)
    endpoint_cols = links.columns
    oriented_df = links.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("component")
    )
    edges_df = materialise(oriented_df.filter("node != component"))
    while (num_tasks := math.ceil(edges_df.count() / links_per_task)) > 1:
        contracted_df = edges_df.repartitionByRange(
            num_tasks, "component", "node"
        ).mapInArrow(_contract_edges, EDGE_SCHEMA)
        stars_df = materialise(
            contracted_df.repartition(num_tasks, "node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
            .distinct()
        )
        parents_df = (
            stars_df.groupBy("node").agg(F.min("component")).toDF("component", "next")
        )
        grandparents_df = materialise(
            salted_join(stars_df, parents_df, "component", "node", "left")
        )
        if (
            grandparents_df.groupBy("node")
            .agg(expr("count(*) + count(next) AS ways"))
            .filter("ways > 1")
            .isEmpty()
        ):
            return stars_df
        edges_df = grandparents_df.select(
            "node", coalesce("next", "component").alias("component")
        )
    return edges_df.coalesce(1).mapInArrow(_contract_edges, EDGE_SCHEMA)


def with_components(
    df: DataFrame, components_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``: the smallest ID in the row's connected component, which may be its own ID."""
    joined_df = df.join(
        components_df.toDF(id_column, "component_id"), id_column, "left"
    )
    return joined_df.withColumn("component_id", coalesce("component_id", id_column))
