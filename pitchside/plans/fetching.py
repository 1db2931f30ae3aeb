"""Fetch player documents into the current history, run after run.

Every request is saved with what came of it.  A run asks only for the players
without a usable answer so far, so it can be repeated until all have one, and
stopped at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from pitchside.plans.history import unify_history
from pitchside.session import save_table
from pitchside.sources import documents
from pitchside.sources.batches import write_batch

KEY = ["element", "league_id", "season"]
#: A request: its answer's id and time, and why it is of no use (NULL: it is) or the matches.
REQUEST = StructType([
    StructField("doc_id", LongType()), StructField("element", LongType()),
    StructField("league_id", LongType()), StructField("season", StringType()),
    StructField("fetched_at", TimestampType()), StructField("status", IntegerType()),
    StructField("reason", StringType()), StructField("error", StringType()),
    StructField("history", ArrayType(documents.HISTORY_ITEM))])

Ask = Callable[[DataFrame], DataFrame]


def saved_requests(spark: SparkSession, path: str) -> DataFrame:
    """All requests made so far, each with its run (``batch``)."""
    return spark.read.schema(StructType([*REQUEST.fields, StructField("batch", IntegerType())])).parquet(path)


def fetch_missing(players: DataFrame, path: str, run: int, ask: Ask) -> None:
    """Ask once for every row of ``players`` (element, league_id, season) that has no
    usable answer under ``path``, and save what came of it there as run ``run``.

    ``ask`` gets these players, with ``requests``, how often each was asked before, and
    returns doc_id, element, league_id, season, fetched_at, status, body and error for
    each; for a web service, ``sources.fetch.fetch_by_key`` does the asking.
    """
    spark = players.sparkSession
    write_batch(spark.createDataFrame([], REQUEST), path, run)  # so that there is a table to read
    before = saved_requests(spark, path).groupBy(*KEY).agg(
        F.count("*").alias("requests"), F.count_if(F.col("reason").isNull()).alias("usable"))
    missing = (players.select(*KEY).distinct().join(before, KEY, "left")
               .where("coalesce(usable, 0) = 0")
               .select(*KEY, F.coalesce("requests", F.lit(0)).alias("requests")))
    # Asked once: the answers are saved as they came before anything else reads them.
    answers = save_table(ask(save_table(missing, "missing-players")), "answers")
    parsed = documents.parse_documents(answers).withColumn(
        "reason", F.when(F.col("error").isNotNull(), "request").otherwise(F.col("reason")))
    write_batch(parsed.select(*REQUEST.fieldNames()), path, run)


def fetched_history(spark: SparkSession, path: str, match_history: DataFrame) -> DataFrame:
    """``match_history`` joined with the usable answers; of a match in both, the row that
    was fetched last counts."""
    return unify_history(match_history, documents.newest_documents(saved_requests(spark, path)))


def fetch_summary(players: DataFrame, path: str, joined: DataFrame) -> DataFrame:
    """Per player: requests made, the usable answer's id, and of the joined history the
    matches, how many of them come from the answer, and their points."""
    made = saved_requests(players.sparkSession, path).groupBy(*KEY).agg(
        F.count("*").alias("requests"),
        F.max(F.when(F.col("reason").isNull(), F.col("doc_id"))).alias("response_id"))
    totals = joined.groupBy("element").agg(
        F.count("*").alias("matches"), F.count_if(F.col("source") == "docs").alias("from_documents"),
        F.sum("total_points").alias("points"))
    count = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("matches", "from_documents", "points")]
    return (players.select(*KEY).join(made, KEY, "left").join(totals, "element", "left")
            .select(*KEY, F.coalesce("requests", F.lit(0)).cast("int").alias("requests"), "response_id", *count))
