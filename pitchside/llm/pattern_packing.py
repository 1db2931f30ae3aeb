"""Pack documents into fixed-length sequences by patterns of lengths.

Only the histogram of lengths decides the plan.  Patterns of two or three
lengths that fill a sequence exactly are fitted to the histogram by
non-negative least squares and used as often as the fit says, rounded down.
The rest is packed largest first, again many equal sequences at a time.  The
plan's size depends on the sequence length, not on the number of documents;
every piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.word_encoding import word_encoder
from pitchside.session import run_dir, ship_package


def exact_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """All (a, b, c) with a <= b <= c, sum ``capacity`` and lengths from
    ``present``; a is 0 in patterns of two."""
    have = np.zeros(capacity + 1, bool)
    have[present] = True
    small = np.concatenate([[0], np.sort(present)])
    found = []
    for a in small[3 * small <= capacity]:
        b = small[(small >= max(a, 1)) & (2 * small <= capacity - a)]
        c = capacity - a - b
        keep = have[c]
        found.append(np.stack([np.full(keep.sum(), a), b[keep], c[keep]], 1))
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def fit_patterns(histogram: np.ndarray, patterns: np.ndarray, rounds: int = 30,
                 added: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative repeats x for which the patterns' lengths best match the
    histogram in least squares: (chosen pattern numbers, repeats).

    An active-set method: each round frees patterns of the steepest descent
    that share no length, solves for the free ones and drops negative ones.
    Fewer rounds leave more to the second step, never a wrong plan.
    """
    chosen, x = np.zeros(0, int), np.zeros(0)
    if not len(patterns):
        return chosen, x
    target = histogram.astype(float)
    target[0] = 0

    def columns(k: np.ndarray) -> np.ndarray:
        a = np.zeros((len(histogram), len(k)))
        for part in patterns[k].T:
            np.add.at(a, (part, np.arange(len(k))), 1.0)
        a[0] = 0
        return a

    for _ in range(rounds):
        rest = target - columns(chosen) @ x
        rest[0] = 0
        gain = rest[patterns].min(axis=1)  # what can be added before a length runs out
        new, used = [], set()
        for k in np.argsort(-gain, kind="stable")[:50 * added]:
            lengths = set(patterns[k].tolist()) - {0}
            if gain[k] >= 1 and not lengths & used:
                new.append(k)
                used |= lengths
            if len(new) == added:
                break
        new = np.setdiff1d(new, chosen).astype(int)
        if not len(new):
            break
        chosen, x = np.append(chosen, new), np.append(x, np.zeros(len(new)))
        while True:
            a = columns(chosen)
            best = np.linalg.solve(a.T @ a + 1e-6 * np.eye(len(chosen)), a.T @ target)
            if (best >= 0).all():
                x = best
                break
            down = best < 0
            step = np.min(x[down] / (x[down] - best[down]))
            x = x + step * (best - x)
            keep = ~(down & (x <= 1e-9))
            chosen, x = chosen[keep], np.maximum(x[keep], 0)
    return chosen, x


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ({length: how many}, repeats) that hold the whole histogram."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan: list[tuple[dict[int, int], int]] = [({capacity: 1}, int(left[capacity]))]
    left[capacity] = 0
    lengths = np.flatnonzero(left)
    # Short documents stay out of the patterns: they fill the gaps of the rest.
    patterns = exact_patterns(lengths[lengths >= capacity // 16], capacity)
    for k, x in zip(*fit_patterns(left, patterns)):
        lengths, counts = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        repeats = min(int(x + 1e-6), int((left[lengths] // counts).min()))
        left[lengths] -= counts * repeats
        plan.append((dict(zip(lengths.tolist(), counts.tolist())), repeats))
    present = np.flatnonzero(left)
    while len(present):
        room, pattern, at = capacity, {}, len(present)
        while room and (at := np.searchsorted(present[:at], room, "right")):
            at -= 1  # the longest length that still fits
            length = int(present[at])
            pattern[length] = min(room // length, int(left[length]))
            room -= length * pattern[length]
        repeats = min(int(left[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] -= n * repeats
        plan.append((pattern, repeats))
        present = present[left[present] > 0]
    return [(pattern, repeats) for pattern, repeats in plan if repeats]


def places(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, pieces a sequence, offset)
    in the order of ranks."""
    found: dict[int, list] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for pattern, repeats in plan:
        offset = 0
        for length, n in pattern.items():
            found.setdefault(length, []).append((ranks.get(length, 0), sequence, n, offset))
            ranks[length] = ranks.get(length, 0) + n * repeats
            offset += n * length
        sequence += repeats
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


def cut_documents(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                  keep_ids: bool = False) -> DataFrame:
    """Every document's pieces: doc_id, piece, start, length, ids_crc32 (and
    ids), with the task that made them and their number among that task's
    pieces of the same length."""
    ship_package(documents.sparkSession)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"),
                                   encoder.encode(batch["text"].tolist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task,
                                 seen[length], part if keep_ids else None))
                    seen[length] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32",
                                              "task", "number", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, "
             "number long, ids binary")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Place every document's ids in as few sequences as the plan finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, and ids (little-endian unsigned 32-bit) if
    ``keep_ids``.  Only documents longer than ``capacity`` have more than one
    piece.  A NULL or empty text has the end id alone; no documents give no
    rows.  Pieces are written to the shared folder once and ranked there.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "pieces")
    cut_documents(documents, tokenizer_path, capacity, end_id, keep_ids).write.option(
        "compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n"))
                 .collect()}  # at most one row for each length up to the capacity
    place = places(pack_lengths(histogram, capacity))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        ranks = rank.to_numpy()
        for own, index in length.groupby(length).indices.items():
            rows = place[own]
            r = ranks[index]
            first, start, n, at = rows[np.searchsorted(rows[:, 0], r, "right") - 1].T
            sequence[index] = start + (r - first) // n
            offset[index] = at + (r - first) % n * own
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = (Window.partitionBy("length").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    base = counts.select("length", "task", F.coalesce(F.sum("n").over(before),
                                                      F.lit(0)).alias("base"))
    placed = pieces.join(base, ["length", "task"]).withColumn(
        "place", find("length", F.col("base") + F.col("number")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id",
                         "place.offset", *(["ids"] if keep_ids else []))
