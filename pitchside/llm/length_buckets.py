"""Cut documents into pieces whose lengths are powers of two.

The binary digits of a document's token count say how it is cut: 13 tokens
make pieces of 8, 4 and 1.  Every piece is a training sequence of its own, so
no sequence holds text of two documents, and sequences of one length lie in
one folder, so batches need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.word_encoding import word_encoder
from pitchside.session import ship_package

BATCH_BYTES = 1 << 25
SEQUENCE_SCHEMA = ("doc_id {}, start long, doc_tokens long, ids binary, sequence_id long, "
                   "length int")


def encode_documents(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit, ``end_id`` last) of every row."""
    ship_package(documents.sparkSession)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            ids, first, size = [], 0, 0
            for row, found in enumerate(encoder.encode(batch.column("text").to_pylist()), 1):
                ids.append(found + end)
                size += len(found)
                if size >= BATCH_BYTES or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, len(ids)), pa.array(ids, pa.binary())],
                        ["doc_id", "ids"])
                    ids, first, size = [], row, 0

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                   "ids binary")


def binary_lengths(tokens: Column, longest: int) -> Column:
    """Array of piece lengths: ``longest`` as often as it fits, then the binary digits of
    the rest, largest first."""
    digits = [tokens.bitwiseAND(F.lit(longest >> k).cast("long")) for k in range(1, longest.bit_length())]
    return F.concat(F.array_repeat(F.lit(longest).cast("long"), F.floor(tokens / longest).cast("int")),
                    F.array_remove(F.array(*digits, F.lit(0).cast("long")), 0))


def cut_pieces(encoded: DataFrame, longest: int) -> DataFrame:
    """Every document's pieces: doc_id, start, doc_tokens, ids and length.

    Plain functions only, so that Spark compiles the step into one loop and cuts each
    piece out of the document's ids without copying them for every piece.
    """
    tokens, length = F.col("doc_tokens"), F.col("length")
    start = F.when(length == longest, F.col("number") * F.col("length")).otherwise(
        tokens - tokens % (2 * length))
    return (encoded.withColumn("doc_tokens", (F.length("ids") / 4).cast("long"))
            .select("*", F.posexplode(binary_lengths(tokens, longest)).alias("number", "length"))
            .select("doc_id", start.alias("start"), "doc_tokens",
                    F.substring("ids", (4 * start + 1).cast("int"), (4 * length).cast("int")).alias("ids"),
                    length.cast("int").alias("length")))


def write_length_buckets(documents: DataFrame, tokenizer_path: str, path: str,
                         longest: int = 4096, end_id: int = 2) -> None:
    """Write every document's ids as sequences of 1, 2, 4, ... ``longest`` ids.

    ``documents`` has doc_id and text; a NULL or empty text has the end id alone,
    and rows with a NULL or repeated doc_id are documents like others.
    ``path`` gets one folder for each length.  Tasks write what they encode,
    without a shuffle, so the sequences of a length are as many files as tasks.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    pieces = cut_pieces(encode_documents(documents, tokenizer_path, end_id), longest)
    (pieces.withColumn("sequence_id", F.monotonically_increasing_id())
     .write.partitionBy("length").option("compression", "zstd").parquet(path))


def read_length_buckets(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """All sequences under ``path``: doc_id, start (the document's ids before it),
    doc_tokens, ids, sequence_id and length.  A filter on length reads only that
    length's folder."""
    return spark.read.schema(SEQUENCE_SCHEMA.format(id_type)).parquet(path)
