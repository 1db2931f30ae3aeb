"""Match-history operators: deduplication, trailing windows, typing, merge.

The history feed delivers some rows twice and later corrections of the
same (player, match) with a newer ``fetched_at``.  Every consumer reads the
*current* history: one row per (element, fixture), newest fetch wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.parsing import (MEASURES, is_bad_text, kickoff_date,
                                         kickoff_timestamp, parse_decimal)
from pitchside.session import save_table

POOL = ("league_id", "season")
HISTORY_KEY = ("element", "fixture")
#: Between copies fetched at the same time, the smaller values count.
TIES = ("total_points", "bonus", "minutes")
#: About as many rows as one task should hold.
TASK_ROWS = 500_000


def deal_by_key(df: DataFrame, key: Sequence[str], rows: int = 0) -> DataFrame:
    """``df`` dealt by key.  ``rows`` says about how many rows it has.

    A table of more than ``TASK_ROWS`` gets a fixed number of tasks, so that none holds
    more: Spark joins small partitions by their compressed size, which says little about
    the memory that sorting them takes.
    """
    if rows <= TASK_ROWS:
        return df.repartition(*key)
    return df.repartition(max(rows // TASK_ROWS + 1, df.sparkSession.sparkContext.defaultParallelism), *key)


def latest_per_key(df: DataFrame, key: Sequence[str], order: list[Column], rows: int = 0) -> DataFrame:
    """Keep the first row per ``key`` under ``order``.

    Rows are dealt by key first and sorted after that.  Without it Spark also sorts
    every input split to limit its groups, which takes memory for the whole split and
    saves little, as few keys repeat.  ``rows`` is that of ``deal_by_key``.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return (deal_by_key(df, key, rows).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def newest_first(columns: Sequence[str]) -> list[Column]:
    """The order of copies of one match, of which the first one counts."""
    return [F.col("fetched_at").desc(), *[F.col(c).asc_nulls_last() for c in TIES if c in columns]]


def dedupe_history(history: DataFrame) -> DataFrame:
    """Current history: per (element, fixture) the row with the newest fetched_at.

    Identical copies count once.  Remaining columns break ties so the result
    does not depend on arrival order.
    """
    return latest_per_key(history, HISTORY_KEY, newest_first(history.columns), history.count())


def pool_rounds(history: DataFrame, by: tuple[str, ...] = POOL) -> DataFrame:
    """Per (pool, round): the earliest kickoff date.  A narrow scan (four
    columns) with a map-side partial aggregate; the result has one row per
    round of each pool.  Repeats and corrections share their kickoff, so
    raw rows give the same dates as current ones."""
    return history.groupBy(*by, "round").agg(F.min(kickoff_date("kickoff_time")).alias("first_day"))


def pool_max_round(history: DataFrame, by: tuple[str, ...] = POOL) -> DataFrame:
    """Largest round per pool, over all rows of the pool."""
    return history.groupBy(*by).agg(F.max("round").alias("_max_round"))


def last_rounds(history: DataFrame, n: int | None, by: tuple[str, ...] = POOL,
                max_source: DataFrame | None = None) -> DataFrame:
    """Rows with round > (pool's max round) - n.  ``n=None`` keeps all rows.

    The maximum is pool-wide, not per player; a round equal to max - n is
    dropped.  The per-pool maxima are a tiny aggregate joined back.
    """
    if n is None:
        return history
    maxima = pool_max_round(max_source if max_source is not None else history, by)
    return (history.join(maxima, list(by), "inner")
            .where(F.col("round") > F.col("_max_round") - F.lit(n))
            .drop("_max_round"))


def saved_current(history: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Current history with the given columns (default: all), written to the
    shared folder once.

    Trailing windows need the pools' last rounds before their rows.  Read from
    the written table, both come from one deduplication, and Spark knows how
    small the table of last rounds is.
    """
    return save_table(dedupe_history(history).select(*columns or history.columns), "current-history")


def recent_history(history: DataFrame, n: int = 7, columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicated history in each pool's last ``n`` rounds.

    A correction can move a match to another round, so rows are deduplicated
    before rounds are compared.  ``columns`` must have the pool and the round.
    """
    return last_rounds(saved_current(history, columns), n)


def with_parsed_measures(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Parse the decimal-text measures to doubles (non-numbers become NULL)."""
    return df.withColumns({m: parse_decimal(m) for m in measures if m in df.columns})


def window_start_date(history: DataFrame, n: int = 5, by: tuple[str, ...] = POOL) -> DataFrame:
    """Per pool, the earliest kickoff date within the last ``n`` rounds of current history.

    Matches are grouped by round first, so only one row a round is compared with the
    pool's last round.
    """
    rounds = save_table(pool_rounds(dedupe_history(history), by), "pool-rounds")
    return last_rounds(rounds, n, by).groupBy(*by).agg(F.min("first_day").alias("min_date"))


def bad_measure_columns(measures=MEASURES) -> Column:
    """Array of the names of measure columns holding non-decimal text."""
    return F.filter(F.array(*[F.when(is_bad_text(m), F.lit(m)) for m in measures]),
                    lambda x: x.isNotNull())


def typed_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and type the four expected_* measures.

    Returns ``(valid, quarantine)``.  NULL stays NULL; text must be a decimal
    number (U+2212 read as minus).  A row with any other text goes to the
    quarantine, once per offending column, with the column name and text.
    Repeated rows are kept as they are.
    """
    flagged = history.withColumn("_bad", bad_measure_columns())
    valid = (flagged.where(F.size("_bad") == 0)
             .select("element", "fixture", "fetched_at",
                     *[parse_decimal(m).alias(m) for m in MEASURES]))
    quarantine = (flagged.where(F.size("_bad") > 0)
                  .select("element", "fixture", "fetched_at", "league_id", "season",
                          F.explode("_bad").alias("column"),
                          F.array(*[F.col(m) for m in MEASURES]).alias("_raw"))
                  .withColumn("raw_value", F.element_at(
                      "_raw", F.array_position(F.array(*[F.lit(m) for m in MEASURES]),
                                               F.col("column")).cast("int")))
                  .drop("_raw"))
    return valid, quarantine


UPSERT_COLUMNS = ("element", "fixture", "league_id", "season", "round", "kickoff_time",
                  "minutes", "total_points", "bonus", "value", "expected_goals",
                  "expected_assists", "expected_goals_conceded", "fetched_at")


def typed_rows(history: DataFrame) -> DataFrame:
    """All rows with measures parsed (non-numbers NULL) and kickoff_time as a naive timestamp."""
    return (history.withColumns({m: parse_decimal(m) for m in MEASURES})
            .withColumn("kickoff_time", kickoff_timestamp("kickoff_time"))
            .select(*UPSERT_COLUMNS))


def current_history(history: DataFrame) -> DataFrame:
    """Current typed history: ``typed_rows`` of the newest fetch per (element, fixture)."""
    return typed_rows(dedupe_history(history))


def merge_current(target: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Upsert typed ``arrivals`` into a typed current-history ``target``.

    Per (element, fixture) the row with the newest fetched_at wins; an
    older arrival changes nothing; re-applying the same rows is a no-op.
    """
    rows = arrivals if target is None else target.unionByName(arrivals)
    return latest_per_key(rows, HISTORY_KEY, newest_first(rows.columns), rows.count())
