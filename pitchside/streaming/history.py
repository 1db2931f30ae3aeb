"""Structured Streaming jobs over arriving history rows and player documents.

History corrections *replace* earlier values, which a streaming aggregation
cannot retract.  So every micro-batch is typed and written as a plain partition
named by its batch id (``sources.batches``), and readers take the newest row of
each key.  A batch that is replayed after a restart or a lost executor changes
nothing: no row is lost or counted twice.  Progress is kept in the stream's
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.operators import features, history
from pitchside.session import save_table
from pitchside.sources import documents
from pitchside.sources.batches import read_batches, write_batch

POOL = ["league_id", "season"]


def read_stream(spark: SparkSession, source: str, schema: StructType,
                files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``source`` as a stream."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                checkpoint: str, available_now: bool = True) -> None:
    """Run ``handle(batch, batch_id)`` over the stream.  With
    ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running until stopped."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="30 seconds")).start()
    if available_now:
        query.awaitTermination()


# ---------------------------------------------------------------------------
# Match history.

def merge_history_stream(spark: SparkSession, source: str, schema: StructType, root: str,
                         files_per_batch: int = 1, available_now: bool = True) -> str:
    """Take in history files arriving in ``source``; returns the path that
    ``current_rows``, ``form_table`` and ``round_totals`` read."""
    path = f"{root}/history"
    run_batches(read_stream(spark, source, schema, files_per_batch),
                lambda batch, batch_id: write_batch(history.typed_rows(batch), path, batch_id),
                f"{root}/_checkpoint", available_now)
    return path


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Current history: of each player's match, the row fetched last."""
    return history.merge_current(None, read_batches(spark, path))


def form_table(spark: SparkSession, path: str, rounds: int = 7) -> DataFrame:
    """Each player's mean points over the pool's last rounds, as of now."""
    current = save_table(current_rows(spark, path).select(*features.POINTS), "stream-points")
    return features.points_per_game_current(current, rounds)


def round_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per (pool, round) of current history: rows, points, distinct players."""
    return (current_rows(spark, path).groupBy(*POOL, "round")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.sum("total_points").cast("bigint").alias("points"),
                 F.count_distinct("element").cast("bigint").alias("players")))


# ---------------------------------------------------------------------------
# Player documents.

def docs_handler(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler: keep the batch's parsed documents, bad ones
    with their reason."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(documents.parse_documents(batch), f"{root}/documents", batch_id)
    return handle


def ingest_docs_stream(spark: SparkSession, source: str, schema: StructType, root: str,
                       files_per_batch: int = 1, available_now: bool = True) -> str:
    """Take in player documents arriving in ``source``; returns the path that
    ``document_history`` and ``document_quarantine`` read."""
    run_batches(read_stream(spark, source, schema, files_per_batch), docs_handler(root),
                f"{root}/_checkpoint", available_now)
    return f"{root}/documents"


def document_history(spark: SparkSession, path: str) -> DataFrame:
    """Typed match rows of each player's newest good document."""
    return documents.document_rows(documents.newest_documents(read_batches(spark, path)))


def document_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The documents that could not be used, with the reason."""
    return documents.quarantine(read_batches(spark, path)).distinct()
