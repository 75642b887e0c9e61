"""Distributed connected components for document graphs that need not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from dimledger.llm.tasks import Batches, Columns, coalesce_batches, map_batches
from dimledger.operators.skew import Lookup, size_aware_join
from dimledger.session import materialize, materialize_and_measure

# Size of one edge in a broadcast table. No step below produces more edges than the input has.
_EDGE_BYTES = 56


def connected_components(input_edges: DataFrame, task_links: int = 500_000) -> Lookup:
    """Return ``doc_id`` and ``component_id`` for documents connected to a smaller ``doc_id``.

    ``input_edges`` has two id columns. A component is identified by its minimum id, which has no
    row in the result.

    Each task first contracts its local edges into stars, about ``task_links`` at a time. Iterations
    of large-star and small-star (Kiveris et al., SoCC 2014) then merge the stars. They use only min
    aggregations, which Spark partially computes before the shuffle, and skew-aware joins, so a
    component of any size or shape converges in a few evenly balanced iterations.
    """
    materialized, metrics = materialize_and_measure(
        input_edges.toDF("node", "parent"), links=count("*")
    )
    if not metrics["links"]:
        return Lookup(
            materialized.toDF("doc_id", "component_id"), ["doc_id"], measured_bytes=0
        )

    def contract_edges(batches: Batches) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, task_links):
            yield _local_components(
                batch["node"].to_numpy(), batch["parent"].to_numpy()
            )

    num_partitions = math.ceil(metrics["links"] / task_links)
    size_bytes = metrics["links"] * _EDGE_BYTES
    stars = map_batches(
        materialized.repartition(num_partitions),
        contract_edges,
        "node bigint, parent bigint",
    )
    edges = materialize(stars)
    converged = num_partitions == 1
    while not converged:
        updated_edges = _small_star(_large_star(edges, size_bytes), size_bytes)
        distinct_edges = updated_edges.groupBy("node", "parent").agg(
            F.max("moved").alias("moved")
        )
        edges, metrics = materialize_and_measure(
            distinct_edges, moved=count_if("moved")
        )
        edges = edges.drop("moved")
        converged = not metrics["moved"]
    return Lookup(edges.toDF("doc_id", "component_id"), ["doc_id"], size_bytes)


def _local_components(left: np.ndarray, right: np.ndarray) -> Columns:
    """Map each non-root id to the minimum id in its component, using only the given edges."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(ids))
    return {"node": ids[has_parent], "parent": ids[root[has_parent]]}


def _large_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Connect each node to its parent's minimum parent. A parent always has the smaller id."""
    grandparents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
    return size_aware_join(edges, grandparents, ["parent"], "left", size_bytes).select(
        "node",
        coalesce("above", "parent").alias("parent"),
        col("above").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    is_other_parent = col("parent") != col("smallest")
    return size_aware_join(edges, min_parents, ["node"], "inner", size_bytes).select(
        when(is_other_parent, col("parent")).otherwise(col("node")).alias("node"),
        col("smallest").alias("parent"),
        (is_other_parent | col("moved")).alias("moved"),
    )
