"""Clusters of whole-number vectors around centroids, with exact arithmetic.

Vectors travel in blocks, each with its vectors' dot products with all centroids.
These products are stored from round to round: when a centroid moves, only the
components that changed are multiplied with the vectors, and the change is added.
Distances follow from the products and squared lengths, so they stay exact.

Each block also carries what its vectors add to every cluster.  Only the sum of
these parts, a few numbers for each centroid, passes through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.shared import Rounds

#: Vectors in one block.
BLOCK = 4096
#: Largest component; distances of such vectors and sums of 2^36 of them fit 64 bits up to 4096 components.
LARGEST = 2**24

STATE = "ids binary, no_id binary, vectors binary, width int, products binary, parts array<long>"
ASSIGNED = "vec_id long, cluster int, distance long"
CENTROIDS = "cluster int, centroid array<long>, n_vectors long, inertia long"


def _smallest(numbers: np.ndarray) -> np.ndarray:
    """The numbers in the narrowest type that holds all of them."""
    return numbers.astype(np.result_type(np.min_scalar_type(numbers.min(initial=0)), np.min_scalar_type(-1 - numbers.max(initial=0))))


def nearest(vectors: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    distances = lengths[:, None] - 2 * products + (centroids * centroids).sum(1)
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _parts(vectors: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Per centroid the sum of its vectors, their number and their distances in all."""
    cluster, distance = nearest(vectors, products, centroids)
    out = np.zeros((len(centroids), vectors.shape[1] + 2), np.int64)
    np.add.at(out, cluster, np.column_stack([vectors, np.ones(len(vectors), np.int64), distance]))
    return out


def scaled_vectors(vectors: DataFrame, size: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector``: each component as the whole part of ``scale`` times it, rounded down.

    Vectors with another number of components than ``size``, or with a null or non-finite one, are left out.
    """
    held = F.col(vector_col).cast("array<double>")
    finite = F.forall(held, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))  # NaN exceeds infinity
    kept = vectors.filter((F.size(held) == size) & finite)
    return kept.select(F.col(id_col).cast("long").alias("vec_id"), F.transform(held, lambda x: F.floor(x * scale)).alias("vector"))


def cluster_vectors(vectors: DataFrame, n_clusters: int, rounds: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Assign every vector of ``vec_id, vector`` to one of at most ``n_clusters`` centroids.

    The first centroids are the vectors with the least SHA-256 of ``<seed>:<vec_id>``, in
    that order.  Each round assigns all vectors to the nearest centroid, the first of
    equally near ones, and moves every centroid that has any to their mean, rounded down.

    Returns ``vec_id, cluster, distance`` (squared) under the last centroids, and for each of
    these ``cluster, centroid, n_vectors, inertia``.  Repeated vectors and ids all count; a vector
    without an id is clustered but starts none.  Without any vector to start from there are no rows.
    Components must lie within 2^24 of zero, all vectors must have the same number of them.
    """
    spark = vectors.sparkSession
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.filter("vec_id is not null").orderBy(rank, "vec_id", "vector").limit(n_clusters).collect()
    if not first:
        return spark.createDataFrame([], ASSIGNED), spark.createDataFrame([], CENTROIDS)
    centroids = np.array([row.vector for row in first], np.int64)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                ids, rows = batch.slice(start, BLOCK).columns
                block = rows.flatten().to_numpy().reshape(len(rows), -1)
                if np.abs(block).max() > LARGEST:
                    raise ValueError(f"a vector has a component beyond {LARGEST}")
                held = _smallest(block)
                no_id = np.asarray(ids.is_null())
                yield state(ids.fill_null(0).to_numpy().tobytes(), no_id.tobytes(), held, block, block @ centroids.T, centroids)

    def state(ids: bytes, no_id: bytes, held: np.ndarray, block: np.ndarray, products: np.ndarray, now: np.ndarray) -> pa.RecordBatch:
        columns = [[ids], [no_id], [held.tobytes()], [held.itemsize], [_smallest(products).tobytes()], [_parts(block, products, now).ravel()]]
        types = [pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [c.split()[0] for c in STATE.split(", ")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[0].as_py() for name, column in zip(names, batch.slice(i, 1).columns)}
                n = len(row["no_id"])
                held = np.frombuffer(row["vectors"], f"i{row['width']}").reshape(n, -1)
                size = len(row["products"]) // (n * len(centroids))
                products = np.frombuffer(row["products"], f"i{size}").reshape(n, -1).astype(np.int64)
                yield row, held, held.astype(np.int64), products

    def moved(before: np.ndarray, now: np.ndarray):
        def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, held, block, products in blocks(batches):
                for i, change in enumerate(now - before):
                    changed = np.flatnonzero(change)
                    products[:, i] += block[:, changed] @ change[changed]
                yield state(row["ids"], row["no_id"], held, block, products, now)

        return update

    def totals(table: DataFrame) -> np.ndarray:
        summed = table.select(F.posexplode("parts").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total")).collect()
        out = np.zeros(centroids.shape[0] * (centroids.shape[1] + 2), np.int64)
        for row in summed:
            out[row["at"]] = row["total"]
        return out.reshape(len(centroids), -1)

    now, state_now = centroids, Rounds(vectors.mapInArrow(begin, STATE), "vector-clusters")
    total = totals(state_now.table)
    for _ in range(rounds):
        filled = total[:, -2] > 0
        after = now.copy()
        after[filled] = total[filled, :-2] // total[filled, -2:-1]
        if (after == now).all():
            break  # later rounds would change nothing
        before, now = now, after
        state_now.replace(state_now.table.mapInArrow(moved(before, now), STATE))
        total = totals(state_now.table)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, block, products in blocks(batches):
            cluster, distance = nearest(block, products, now)
            ids = pa.array(np.frombuffer(row["ids"], np.int64), mask=np.frombuffer(row["no_id"], bool))
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    described = [(i, c.tolist(), int(t[-2]), int(t[-1])) for i, (c, t) in enumerate(zip(now, total))]
    return state_now.table.mapInArrow(assign, ASSIGNED), spark.createDataFrame(described, CENTROIDS)
