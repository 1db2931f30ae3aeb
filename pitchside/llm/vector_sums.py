"""Exact sums over tables of whole-number vectors."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import ship_package

#: Sums travel as two numbers, high * 2^62 + low, that decimals of 38 digits hold.
LOW_BITS = 62
MOMENT_SCHEMA = "i int, j int, high decimal(38,0), low decimal(38,0)"


def to_whole(values: np.ndarray) -> np.ndarray:
    """The same numbers as Python integers, which have no limit."""
    return np.frompyfunc(int, 1, 1)(values)


def dense(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """A column of vectors as a matrix of doubles; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def exact_gram(rows: np.ndarray) -> np.ndarray:
    """The sum of all rows' outer products as Python integers.

    Doubles hold whole numbers up to 2^53, so as many rows are multiplied at
    once as keep every sum below that.
    """
    step = int(2 ** 53 // max(float(np.abs(rows).max(initial=0)), 1.0) ** 2)
    if step < 64:
        whole = to_whole(rows)
        return whole.T @ whole
    total = np.zeros((rows.shape[1],) * 2, object)
    for at in range(0, len(rows), step):
        part = rows[at:at + step]
        total += to_whole(part.T @ part)
    return total


def moments(vectors: DataFrame) -> np.ndarray:
    """``[[n, S], [S, G]]`` of the ``vector`` column (arrays of whole doubles, no
    NULLs): the number of rows, their sums by dimension and the sum of their
    outer products, exact.

    Every task sends one sum for each pair of dimensions, so the shuffle does
    not grow with a task's rows.  No rows give a matrix with n = 0.
    """
    ship_package(vectors.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            rows = dense(batch.column(0), len(total) - 1)
            part = exact_gram(np.hstack([np.ones((len(rows), 1)), rows]))
            part[:len(total), :len(total)] += total
            total = part
        i, j = np.triu_indices(len(total))
        high, low = zip(*(divmod(x, 1 << LOW_BITS) for x in total[i, j]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             *(pa.array(map(Decimal, x), pa.decimal128(38, 0)) for x in (high, low))],
            ["i", "j", "high", "low"])

    sums = (vectors.select("vector").mapInArrow(add, MOMENT_SCHEMA).groupBy("i", "j")
            .agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect())
    found = np.zeros((max((r.j for r in sums), default=0) + 1,) * 2, object)
    for r in sums:  # one row for each pair of dimensions
        found[r.i, r.j] = found[r.j, r.i] = (int(r.high) << LOW_BITS) + int(r.low)
    return found
