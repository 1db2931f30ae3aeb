"""Token files whose id blocks are split into planes before compression.

A file row is a chunk of whole documents.  Its ids are cut into blocks of
fixed size; each block of 32-bit ids is transposed into 4 byte planes or 32 bit
planes, and each plane is compressed with zstandard.  The high planes of small
ids are all zero and cost almost nothing.  A chunk also keeps its documents'
ids and lengths, and a second small table keeps each shard's first position.
Spark writes and reads both tables, so they can lie in any shared store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.word_encoding import word_encoder
from pitchside.session import ship_package

CHUNK = ("shard int, chunk int, first_id long, doc_ids array<long>, lengths array<long>, "
         "planes array<binary>")


def to_planes(ids: np.ndarray, block: int, kind: str = "byte") -> list[bytes]:
    """The compressed planes of ``ids``, block after block, lowest plane first."""
    packer, planes = zstandard.ZstdCompressor(level=3), []
    for start in range(0, len(ids), block):
        bytes_ = ids[start:start + block].astype("<u4").view(np.uint8).reshape(-1, 4)
        if kind == "bit":
            bits = np.unpackbits(bytes_, axis=1, bitorder="little")
            rows = np.packbits(bits.T, axis=1, bitorder="little")
        else:
            rows = np.ascontiguousarray(bytes_.T)
        planes += [packer.compress(row.tobytes()) for row in rows]
    return planes


def from_planes(planes: list[bytes], n: int, block: int, kind: str = "byte") -> np.ndarray:
    """The ``n`` ids that ``to_planes`` was given."""
    unpacker, per, out = zstandard.ZstdDecompressor(), 32 if kind == "bit" else 4, []
    for k, start in enumerate(range(0, n, block)):
        size = min(block, n - start)
        rows = np.stack([np.frombuffer(unpacker.decompress(p), np.uint8)
                         for p in planes[k * per:(k + 1) * per]])
        if kind == "bit":
            rows = np.packbits(np.unpackbits(rows, axis=1, count=size, bitorder="little").T,
                               axis=1, bitorder="little").T
        out.append(np.ascontiguousarray(rows.T).view("<u4").ravel())
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def write_token_files(documents: DataFrame, tokenizer_path: str, target: str, end_id: int = 2,
                      block: int = 65536, chunk_ids: int = 1_000_000, kind: str = "byte") -> None:
    """Encode every text and write ``target``/chunks and ``target``/shards.

    Documents lie in ascending doc_id order (NULL first; equal ids by text),
    each with ``end_id`` after its own ids.  A NULL text is empty.  A chunk
    closes once it has ``chunk_ids`` ids, so only a document longer than that
    makes a larger one.  The tokenizer file must be readable on the executors.
    """
    ship_package(documents.sparkSession)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        ids, names, size, first, number = [], [], 0, 0, 0

        def chunk() -> pd.DataFrame:
            lengths = [len(x) // 4 for x in ids]
            planes = to_planes(np.frombuffer(b"".join(ids), "<u4"), block, kind)
            return pd.DataFrame({"shard": [shard], "chunk": [number], "first_id": [first],
                                 "doc_ids": [names], "lengths": [lengths], "planes": [planes]})

        for batch in batches:
            doc_ids = [None if pd.isna(x) else int(x) for x in batch["doc_id"]]
            for doc_id, own in zip(doc_ids, encoder.encode(batch["text"].tolist())):
                ids.append(own + end)
                names.append(doc_id)
                size += len(own) // 4 + 1
                if size >= chunk_ids:
                    yield chunk()
                    ids, names, size, first, number = [], [], 0, first + size, number + 1
        if ids:
            yield chunk()

    ordered = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    chunks = ordered.mapInPandas(encode, CHUNK)
    chunks.write.option("compression", "none").parquet(f"{target}/chunks")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    # One row a shard: a running sum over as many rows as there were write tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (documents.sparkSession.read.parquet(f"{target}/chunks").groupBy("shard")
     .agg(F.sum(size).alias("n_ids"))
     .withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
     .write.parquet(f"{target}/shards"))


def read_token_files(spark: SparkSession, target: str, block: int = 65536,
                     kind: str = "byte") -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian
    unsigned 32-bit, with the end id) of every document."""
    ship_package(spark)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = np.cumsum(np.asarray(row.lengths, np.int64))
                data = from_planes(list(row.planes), int(ends[-1]), block, kind).tobytes()
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids],
                                       "Int64"),
                    "start": starts + row.start,
                    "ids": [data[4 * a:4 * b] for a, b in zip(starts, ends)]})

    # There is one shard row for each write task, so they can be broadcast.
    shards = F.broadcast(spark.read.parquet(f"{target}/shards").select(
        "shard", F.col("start").alias("shard_start")))
    return (spark.read.parquet(f"{target}/chunks").join(shards, "shard")
            .select("doc_ids", "lengths", "planes",
                    (F.col("first_id") + F.col("shard_start")).alias("start"))
            .mapInPandas(decode, "doc_id long, start long, ids binary"))
