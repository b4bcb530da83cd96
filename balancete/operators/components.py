"""Connected components of nodes that are linked by shared values.

Uses randomized contraction: each iteration relabels every node with the minimum of itself and its
neighbours under some ordering, then drops self-loops. With a new pseudo-random ordering per iteration,
the graph shrinks geometrically regardless of topology (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from balancete.operators.lookup import Lookup
from balancete.operators.staging import stage, stage_with_metrics

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return the ``component`` of each connected ``node``, given rows of ``node`` and a group key, ``tie``.

    Nodes that share a non-null ``tie`` are connected. A component's id is the id of one of its nodes.
    Isolated nodes are omitted.
    """
    # Link each group's nodes to its minimum node, the hub, so the edge count is linear in the group size.
    memberships = memberships.filter("tie IS NOT NULL")
    hubs = memberships.groupBy("tie").agg(
        F.min("node").alias("other"), F.max("node").alias("greatest")
    )
    hub_lookup = Lookup(hubs.filter("other != greatest").drop("greatest"), "tie")
    edges, n_edges = _stage_edges(hub_lookup.join(memberships))

    mappings: list[Lookup] = []
    while n_edges or not mappings:
        mappings.append(_build_contraction_map(edges, step=len(mappings)))
        edges, n_edges = _stage_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
            )
        )

    # Compose the mappings in reverse, starting with the smallest, so that each is read only once.
    component_map = mappings.pop()
    while mappings:
        component_map = Lookup(
            _relabel_nodes(mappings.pop().rows, "new", component_map), "old"
        )
    return component_map.rows.selectExpr("old AS node", "new AS component")


def links_to_spanning_memberships(edges: DataFrame) -> DataFrame:
    """Reduce edges (two integer columns) to memberships with the same connectivity, one per node and partition."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            for src, dst in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), strict=True
            ):
                parents[find_root(src)] = find_root(dst)
        if parents:
            yield pa.record_batch(
                {"node": list(parents), "tie": [find_root(node) for node in parents]}
            )

    return stage(
        edges.toDF("one", "other").mapInArrow(union_find, "node long, tie long")
    )


def _stage_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
    edges = pairs.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    staged, metrics = stage_with_metrics(edges.distinct(), count=count("*"))
    return staged, metrics["count"]


def _build_contraction_map(edges: DataFrame, step: int) -> Lookup:
    """Map each node (``old``) to the minimum of itself and its neighbours (``new``) in this step's ordering."""
    endpoints = array("node", "other")
    candidates = edges.select(explode(endpoints).alias("old"), "node", "other").select(
        "old", explode(endpoints).alias("new")
    )
    # The first step uses the natural ordering, which contracts each group into its hub immediately.
    sort_key = xxhash64("new", lit(step)) if step else col("new")
    return Lookup(
        candidates.groupBy("old").agg(min_by("new", sort_key).alias("new")), "old"
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Apply ``mapping`` to one column, leaving unmapped values unchanged."""
    keyed = df.select(struct("*").alias("row"), col(column).alias("old"))
    relabelled = col("row").withField(column, coalesce("new", "old"))
    return mapping.join(keyed, "left").select(relabelled.alias("row")).select("row.*")
