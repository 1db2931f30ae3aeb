"""Exact k-means on whole-number vectors with a filter in rotated coordinates.

Vectors are rotated onto the principal components of the table, and the first
few coordinates are stored with the norm of the rest.  The distance in those
coordinates plus the squared difference of the two norms never exceeds the full
distance, so most centroids are ruled out without looking at the whole vector;
the others are compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.vector_sums import dense, moments, to_whole
from pitchside.session import run_dir, ship_package


class Rotation:
    """The table's mean and its ``leading`` principal directions."""

    def __init__(self, sums: np.ndarray, leading: int):
        n = max(int(sums[0, 0]), 1)
        self.mean = (sums[0, 1:] / n).astype(float)
        scatter = sums[1:, 1:] * n - np.outer(sums[0, 1:], sums[0, 1:])
        self.directions = np.linalg.eigh((scatter / n ** 2).astype(float))[1][:, ::-1][:, :leading]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Leading coordinates of every row, then the norm of the rest."""
        moved = rows - self.mean
        front = moved @ self.directions
        rest = np.linalg.norm(moved - front @ self.directions.T, axis=1)
        return np.hstack([front, rest[:, None]])


def squared_distances(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact; small numbers as int64, others as Python's."""
    if max(np.abs(rows).max(initial=0), np.abs(centre).max(initial=0)) < 2 ** 31 / max(len(centre), 1) ** .5:
        return ((rows - centre).astype(np.int64) ** 2).sum(axis=1)
    return ((to_whole(rows) - to_whole(centre)) ** 2).sum(axis=1)


def nearest(rows: np.ndarray, rotated: np.ndarray, centres: np.ndarray,
            rotated_centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centre (ties: the smaller number), its squared distance, and
    how many distances were computed in full."""
    # ||a - b||^2 of rotated coordinates is the lower bound; the margin covers rounding.
    a, b = (rotated ** 2).sum(axis=1)[:, None], (rotated_centres ** 2).sum(axis=1)
    bound = a + b - 2 * rotated @ rotated_centres.T - 1e-9 * (a + b) - 1e-6
    first = bound.argmin(axis=1)
    cluster, distance = first.copy(), np.zeros(len(rows), object)
    for k, centre in enumerate(centres):
        own = first == k
        distance[own] = squared_distances(rows[own], centre)
    compared = len(rows)
    for k, centre in enumerate(centres):
        left = np.flatnonzero((first != k) & (bound[:, k] <= distance.astype(float)))
        found = squared_distances(rows[left], centre)
        better = (found < distance[left]) | ((found == distance[left]) & (k < cluster[left]))
        cluster[left[better]], distance[left[better]] = k, found[better]
        compared += len(left)
    return cluster, distance, compared


def assign(table: DataFrame, centres: np.ndarray, rotation: Rotation, schema: str,
           make: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]
           ) -> DataFrame:
    """Find every row's centre and return what ``make`` makes of a batch, its rows,
    their clusters and distances."""
    rotated_centres = rotation(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = dense(batch.column("vector"), centres.shape[1])
            cluster, distance, _ = nearest(rows, dense(batch.column("rotated")), centres,
                                           rotated_centres)
            yield make(batch, rows, cluster, distance)

    return table.mapInArrow(run, schema)


def move_centres(table: DataFrame, centres: np.ndarray, rotation: Rotation) -> np.ndarray:
    """Every centre at floor(mean) of its rows; one without rows stays."""

    def sums(batch: pa.RecordBatch, rows: np.ndarray, cluster: np.ndarray, _) -> pa.RecordBatch:
        found = []
        for k in np.unique(cluster):
            own = rows[cluster == k]
            exact = np.abs(own).max(initial=0) * len(own) < 2 ** 53
            total = to_whole(own.sum(axis=0)) if exact else to_whole(own).sum(axis=0)
            found += [(k, i, Decimal(x)) for i, x in enumerate([len(own), *total])]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.decimal128(38, 0)))],
            ["cluster", "i", "part"])

    moved = to_whole(centres)
    parts = (assign(table, centres, rotation, "cluster int, i int, part decimal(38,0)", sums)
             .groupBy("cluster", "i").agg(F.sum("part").alias("part")).collect())
    counts = {r.cluster: int(r.part) for r in parts if r.i == 0}
    for r in parts:  # a row for each centre and dimension
        if r.i:
            moved[r.cluster, r.i - 1] = int(r.part) // counts[r.cluster]
    return moved.astype(float)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
                    leading: int = 16) -> DataFrame:
    """Assign every row to one of ``clusters`` centroids after ``rounds`` rounds.

    ``vectors`` has vec_id and vector (arrays of whole doubles; NULLs are left out,
    shorter vectors end in zeros).  The centroids start at the rows with the
    smallest sha256 of "seed:vec_id"; rows with a NULL vec_id are clustered but
    never start one, and of rows with the same vec_id the smaller vectors come
    first.  ``leading`` coordinates are stored for the filter; they change the
    speed, never the result.  Returns vec_id, cluster, distance (squared),
    cluster_inertia, inertia (decimals) and centroid_sha256, the hash of the final
    centroid's components joined by commas.  No vectors, or none with a vec_id,
    give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    own = vectors.select("vec_id", "vector").where("vector IS NOT NULL")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = [r.vector for r in own.where("vec_id IS NOT NULL").orderBy(key, "vector")
              .limit(clusters).collect()]
    sums = moments(own)
    rotation = Rotation(sums, leading)
    centres = dense(pa.array(starts, pa.list_(pa.float64())), len(sums) - 1)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = rotation(dense(batch.column("vector"), len(sums) - 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(rotated), pa.list_(pa.float64()))],
                ["vec_id", "vector", "rotated"])

    id_type = own.schema["vec_id"].dataType.simpleString()
    path, schema = run_dir(spark, "clusters"), f"vec_id {id_type}, vector array<double>"
    (own.where(F.lit(bool(starts))).mapInArrow(rotate, f"{schema}, rotated array<double>")
     .write.option("compression", "zstd").parquet(f"{path}/rotated"))
    table = spark.read.parquet(f"{path}/rotated")
    for _ in range(rounds if starts else 0):
        centres = move_centres(table, centres, rotation)

    def places(batch: pa.RecordBatch, _, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(cluster, pa.int32()),
             pa.array(map(Decimal, map(int, distance)), pa.decimal128(38, 0))],
            ["vec_id", "cluster", "distance"])

    assign(table, centres, rotation, f"vec_id {id_type}, cluster int, distance decimal(38,0)",
           places).write.parquet(f"{path}/assigned")
    assigned = spark.read.parquet(f"{path}/assigned")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster")
               .agg(F.sum("distance").alias("total")).collect()}
    summary = pd.DataFrame([(k, Decimal(inertia.get(k, 0)), Decimal(sum(inertia.values())),
                             hashlib.sha256(",".join(map(str, map(int, c))).encode()).hexdigest())
                            for k, c in enumerate(centres)],
                           columns=["cluster", "cluster_inertia", "inertia", "centroid_sha256"])
    known = spark.createDataFrame(summary, "cluster int, cluster_inertia decimal(38,0), "
                                           "inertia decimal(38,0), centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(  # one row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
