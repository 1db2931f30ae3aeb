"""Whiten vectors along principal components found with exact arithmetic.

Spark sums the outer products of all different vectors in whole numbers.  The
scatter matrix is then an integer matrix, and its characteristic polynomial is
found exactly: modulo many primes, each on its own in a Spark task, by
reduction to Hessenberg form, and from the remainders by the Chinese remainder
theorem.  All roots are real, so Descartes' rule counts them exactly; halving
intervals isolates the largest ones to far more digits than a double has, and
one step of inverse iteration with such a root gives its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.vector_sums import dense, moments, to_whole
from pitchside.session import run_dir, ship_package

#: Binary places of a root.
ROOT_BITS = 96


def largest_primes(count: int) -> list[int]:
    """``count`` of the largest primes below 2^31, by a sieve of the last numbers."""
    first = 2 ** 31 - 64 * (count + 1)  # every twenty-second number there is prime
    prime = np.ones(2 ** 31 - first, bool)
    for q in range(2, math.isqrt(2 ** 31) + 1):
        prime[-first % q::q] = False
    return (np.flatnonzero(prime)[-count:] + first).tolist()


def polynomial_remainders(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime (below 2^31), a row for
    each prime, constant first."""
    size, each = len(matrix), np.arange(len(primes))
    p = primes.astype(np.int64)[:, None]
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    for k in range(size - 2):
        # Bring an entry other than 0 below the diagonal and clear the rest of the column.
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        rows = h[each, pivot].copy()
        h[each, pivot] = h[:, k + 1]
        h[:, k + 1] = rows
        columns = h[each, :, pivot].copy()
        h[each, :, pivot] = h[:, :, k + 1]
        h[:, :, k + 1] = columns
        inverse = np.array([pow(int(a), -1, int(q)) if a else 0
                            for a, q in zip(h[:, k + 1, k], primes)], np.int64)
        times = h[:, k + 2:, k] * inverse[:, None] % p
        h[:, k + 2:] = (h[:, k + 2:] - times[:, :, None] * h[:, None, k + 1]) % p[:, None]
        h[:, :, k + 1] = (h[:, :, k + 1]
                          + (h[:, :, k + 2:] * times[:, None] % p[:, None]).sum(axis=2)) % p
    leading = [np.ones((len(primes), 1), np.int64)]  # polynomials of the leading blocks
    for k in range(size):
        new = np.pad(leading[k], ((0, 0), (1, 0)))
        new[:, :-1] -= h[:, k, k, None] * leading[k] % p
        below = np.ones_like(p)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i, None] % p
            new[:, :i + 1] -= h[:, i, k, None] * below % p * leading[i] % p
        leading.append(new % p)
    return leading[-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant first, of a positive
    semidefinite integer matrix.  Spark shares out the primes."""
    ship_package(spark)
    # No coefficient exceeds the product of all 1 + diagonal entries.
    bits = 2 + sum((1 + int(x)).bit_length() for x in np.diag(matrix))
    primes = largest_primes(bits // 30 + 1)

    def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = polynomial_remainders(matrix, batch["prime"].to_numpy())
            yield pd.DataFrame({"prime": batch["prime"], "found": list(found)})

    tasks = min(spark.sparkContext.defaultParallelism, len(primes))
    rows = (spark.createDataFrame([(q,) for q in primes], "prime long").repartition(tasks)
            .mapInPandas(remainders, "prime long, found array<long>").collect())
    whole = math.prod(primes)
    total = [0] * (len(matrix) + 1)
    for prime, found in rows:
        rest = whole // prime
        weight = rest * pow(rest, -1, prime)
        total = [t + weight * c for t, c in zip(total, found)]
    return [(t + whole // 2) % whole - whole // 2 for t in total]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, repeated ones as often as they occur, if all
    are real: the changes of sign in the polynomial moved by ``at``."""
    rest, moved = polynomial[::-1], []
    while rest:
        *rest, last = accumulate(rest, lambda a, b: a * at + b)
        moved.append(last)
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int]]:
    """(root times 2^ROOT_BITS, how often) of at least the ``wanted`` largest positive
    roots, largest first, if there are so many; no root may be negative or not real."""
    size = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (size - k) for k, c in enumerate(polynomial)]
    found: list[tuple[int, int]] = []
    # Roots in (low, high], with how many exceed either end; the largest come last.
    todo = [(0, 1 - scaled[-2], roots_above(scaled, 0), 0)] if size else []
    while todo and sum(n for _, n in found) < wanted:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found.append((high, above_low - above_high))
            continue
        middle = (low + high) // 2
        if above_low - above_high == 1:  # one root: the sign tells the side
            *_, value = accumulate(scaled[::-1], lambda a, b: a * middle + b)
            above = above_high if value == 0 or (value > 0) == (above_high % 2 == 0) else above_low
        else:
            above = roots_above(scaled, middle)
        todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def components_of(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` orthonormal columns v with matrix v = root / 2^ROOT_BITS v, by one step
    of inverse iteration in whole numbers."""
    size = len(matrix)
    rows = np.hstack([matrix * (1 << ROOT_BITS), to_whole(
        np.random.default_rng(1).integers(1, 1 << 30, (size, count))) << ROOT_BITS])
    rows[np.arange(size), np.arange(size)] -= root
    places = 2 * ROOT_BITS
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        times = (rows[k + 1:, k] << places) // rows[k, k]
        rows[k + 1:, k:] -= (times[:, None] * rows[k, k:]) >> places
    found = np.zeros((size, count), object)
    for k in range(size - 1, -1, -1):
        found[k] = ((rows[k, size:] << places) - rows[k, k + 1:size] @ found[k + 1:]) // rows[k, k]
    return np.linalg.qr(((found << 60) // np.abs(found).max(axis=0)).astype(float))[0]


@dataclass
class Whitening:
    """n * x - sums, divided by n and multiplied by ``weights``, is x whitened."""

    n: int
    sums: np.ndarray  # by dimension
    weights: np.ndarray  # a column for each component
    explained: list[float]  # each component's share of the variance

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """n * x - sums of every row, exact: small numbers as int64, others as Python's."""
        most = self.n * float(np.abs(rows).max(initial=0)) + float(max(map(abs, self.sums), default=0))
        kind = np.int64 if most < 2 ** 62 else object
        return (rows.astype(kind) if kind is np.int64 else to_whole(rows)) * self.n - self.sums.astype(kind)

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        return deviations.astype(float) / max(self.n, 1) @ self.weights


def fit_whitening(distinct: DataFrame, components: int) -> Whitening:
    """The whitening of a table of ``vector`` (arrays of whole doubles)."""
    sums = moments(distinct)
    n, scatter = int(sums[0, 0]), sums[0, 0] * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    trace = int(np.trace(scatter)) if len(scatter) else 0
    weights, explained = [np.zeros((len(scatter), 0))], []
    if trace:
        shared = math.gcd(*scatter.ravel().tolist())  # smaller numbers, same components
        scatter //= shared
        for root, count in largest_roots(
                characteristic_polynomial(distinct.sparkSession, scatter), components):
            variance = Fraction(root * shared, n * n << ROOT_BITS)
            weights.append(components_of(scatter, root, count) / math.sqrt(variance))
            explained += [float(Fraction(root * shared, trace << ROOT_BITS))] * count
    return Whitening(n, sums[0, 1:], np.hstack(weights)[:, :components], explained[:components])


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, measured
    on all of ``distinct``."""
    size = model.weights.shape[1]
    i, j = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = model.whiten(model.deviations(dense(batch.column(0), len(model.sums))))
            total += rows.T @ rows / model.n
        yield pa.RecordBatch.from_pandas(pd.DataFrame({"i": i, "j": j, "part": total[i, j]}))

    found = (distinct.select("vector").mapInArrow(add, "i long, j long, part double")
             .groupBy("i", "j").agg(F.sum("part").alias("part")).collect())
    return max((abs(r.part - (r.i == r.j)) for r in found), default=0.0)


def whiten_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every row of ``vectors`` along its first ``components`` whitened components.

    ``vectors`` has vec_id and vector (arrays of whole doubles; NULLs are left out,
    shorter vectors end in zeros).  The components are those of all different
    vectors, each counted once.  Returns for each row and component vec_id,
    component (from 1), n (different vectors), deviation (sum of (n * x - sums)^2, a
    decimal, NULL beyond 38 digits), whitened, explained (share of the variance)
    and identity_error.  Directions without variance have no component, so equal
    vectors alone give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    own = vectors.select("vec_id", "vector").where("vector IS NOT NULL")
    path = run_dir(spark, "distinct-vectors")
    own.select("vector").distinct().write.option("compression", "zstd").parquet(path)
    distinct = spark.read.parquet(path)
    model = fit_whitening(distinct, components)
    error, size = identity_error(distinct, model), len(model.explained)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = model.deviations(dense(batch.column("vector"), len(model.sums)))
            squares = (rows.astype(object) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"),
                 pa.array([Decimal(int(x)) if x < 10 ** 38 else None for x in squares],
                          pa.decimal128(38, 0)),
                 pa.array(list(model.whiten(rows)), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "values"])

    id_type = own.schema["vec_id"].dataType.simpleString()
    found = own.mapInArrow(apply, f"vec_id {id_type}, deviation decimal(38,0), values array<double>")
    shares = F.array(*map(F.lit, model.explained)) if size else F.array().cast("array<double>")
    return found.select(
        "vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))
