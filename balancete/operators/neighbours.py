"""Approximate nearest neighbour search over sparse vectors by cosine similarity.

A sample of the vectors serves as centroids. Each vector is assigned to the cell of its nearest
centroid and probes the cells of its few nearest centroids (Chierichetti and others, "Finding near
neighbors through cluster pruning", 2007). Dense regions get more centroids and ties are broken at
random, so cells stay small even with duplicate vectors. Centroids are compared using feature-hashed
sketches; candidate neighbours are compared using their full vectors.
"""

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from balancete.operators.spreading import repartition_by_row_count
from balancete.operators.staging import stage, stage_with_metrics

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKETCH_WIDTH = 512
# Centroid sketches are sent to every executor and take 128 MiB at this limit. Beyond it, cells grow instead.
MAX_CENTROIDS = 1 << 16

_DOT_PRODUCT_BATCH_SIZE = 1 << 22
_VECTOR_COLUMNS = ("id", "keys", "weights")


def find_nearest_neighbours(
    vectors: DataFrame, count: int, cell_size: int = 128, n_probes: int = 32
) -> DataFrame:
    """Return ``neighbour``, ``similarity`` and ``position`` for the ``count`` nearest neighbours of each ``id``.

    Fewer are returned only if there aren't enough other vectors. ``vectors`` must have a unique
    string ``id``, an array of distinct string ``keys`` and a parallel array of positive ``weights``.
    ``n_probes`` is the number of cells searched per vector; higher values improve recall.
    """
    slots = transform("keys", lambda key: pmod(F.hash(key), lit(SKETCH_WIDTH)))
    sketched = vectors.select(
        *_VECTOR_COLUMNS, slots.alias("slots"), xxhash64("id").alias("lot")
    )
    vectors, metrics = stage_with_metrics(sketched, count=F.count("*"))
    n_centroids = min(MAX_CENTROIDS, max(count + 1, ceil(metrics["count"] / cell_size)))
    sampled = vectors.filter(
        pmod("lot", lit(max(1, metrics["count"] // (2 * n_centroids + 100)))) == 0
    )
    centroids = stage(sampled.orderBy("lot").limit(n_centroids)).orderBy("lot")
    assigned = stage(
        _assign_cells(vectors, centroids.select("slots", "weights").toArrow(), n_probes)
    )

    def search_cell(queries: pa.Table, members: pa.Table) -> pa.Table:
        keys = pc.unique(pc.list_flatten(members["keys"]))
        member_matrix = _to_normalized_matrix(
            members, pc.index_in(pc.list_flatten(members["keys"]), keys), len(keys)
        )
        results = []
        chunk_size = 1 + _DOT_PRODUCT_BATCH_SIZE // max(*member_matrix.shape, 1)
        for start in range(0, len(queries) + 1, chunk_size):
            chunk = queries.slice(start, chunk_size)
            cosines = (
                _to_normalized_matrix(
                    chunk, pc.index_in(pc.list_flatten(chunk["keys"]), keys), len(keys)
                )
                @ member_matrix.T
            )
            top_indices = np.argsort(-cosines, axis=1, kind="stable")[:, : count + 1]
            query_indices = np.repeat(np.arange(len(chunk)), top_indices.shape[1])
            top_indices = top_indices.ravel()
            pairs = {
                "id": chunk["id"].take(query_indices),
                "neighbour": members["id"].take(top_indices),
            }
            results.append(
                pa.table({**pairs, "similarity": cosines[query_indices, top_indices]})
            )
        return pa.concat_tables(results)

    # Replicate a few centroids to every cell so that each vector has enough candidates.
    fallbacks = centroids.limit(count + 1)
    members = assigned.join(broadcast(fallbacks), "id", "anti").select(
        *_VECTOR_COLUMNS, col("cells")[0].alias("cell")
    )
    members = members.union(
        fallbacks.select(
            *_VECTOR_COLUMNS, explode(sequence(lit(0), lit(n_centroids - 1)))
        )
    )
    queries = assigned.select(*_VECTOR_COLUMNS, explode("cells")).toDF(
        *_VECTOR_COLUMNS, "cell"
    )
    cells = queries.groupBy("cell").cogroup(members.groupBy("cell"))
    candidates = cells.applyInArrow(
        search_cell, "id string, neighbour string, similarity double"
    ).filter("id != neighbour")
    similarity = least(F.max("similarity"), lit(1.0)).alias("similarity")
    n_candidates = metrics["count"] * min(n_probes, n_centroids) * (count + 1)
    pairs = (
        repartition_by_row_count(candidates, n_candidates, "id")
        .groupBy("id", "neighbour")
        .agg(similarity)
    )
    position = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "neighbour")
    )
    return pairs.withColumn("position", position).filter(col("position") <= count)


def _assign_cells(vectors: DataFrame, centroids: pa.Table, n_probes: int) -> DataFrame:
    """Add ``cells``: the indices of each vector's nearest centroids, nearest first."""
    sketches = _to_normalized_matrix(
        centroids, pc.list_flatten(centroids["slots"]), SKETCH_WIDTH
    ).astype(np.float32)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 1 + _DOT_PRODUCT_BATCH_SIZE // max(sketches.shape)
        salts = np.random.default_rng(0).integers(1 << 62, size=len(sketches))
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            cosines = (
                _to_normalized_matrix(
                    chunk, pc.list_flatten(chunk["slots"]), SKETCH_WIDTH
                ).astype(np.float32)
                @ sketches.T
            )
            # The products overflow int64, giving each vector-centroid pair a deterministic tie-breaking jitter below 1e-6.
            distances = np.outer(chunk["lot"].to_numpy(), salts) * 1e-25 - cosines
            nearest = np.argpartition(
                distances, min(n_probes, len(sketches)) - 1, axis=1
            )[:, :n_probes]
            nearest = np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
            yield chunk.append_column(
                "cells", pa.array(nearest.tolist(), pa.list_(pa.int32()))
            )

    return vectors.mapInArrow(
        assign_batches, vectors.withColumn("cells", lit(None).cast("array<int>")).schema
    )


def _to_normalized_matrix(
    vectors: pa.Table | pa.RecordBatch, column_indices: pa.Array, width: int
) -> np.ndarray:
    """Build a dense matrix of the L2-normalized vectors, dropping weights whose column index is null."""
    row_indices = pc.list_parent_indices(vectors["weights"]).to_numpy()
    weights = pc.list_flatten(vectors["weights"]).to_numpy()
    norms = np.sqrt(np.bincount(row_indices, weights**2))
    matrix = np.zeros((len(vectors), width + 1))
    np.add.at(
        matrix,
        (row_indices, column_indices.fill_null(width).to_numpy()),
        weights / norms[row_indices],
    )
    return matrix[:, :width]
