"""What saved squads really scored, against the best squad possible in hindsight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.selection import SquadRules, select_optimal
from pitchside.operators.stars import attach_player_dims
from pitchside.session import save_table

POOL = ["league_id", "season"]
SPAN = [*POOL, "snapshot_date", "next_date"]


def saved_spans(saved: DataFrame) -> DataFrame:
    """Every saved squad (pool, scenario, snapshot_date) with ``next_date``, when the
    scenario's next one was saved (NULL for the newest)."""
    dates = saved.select(*POOL, "scenario", "snapshot_date").distinct()
    following = Window.partitionBy(*POOL, "scenario").orderBy("snapshot_date")
    return dates.withColumn("next_date", F.lead("snapshot_date").over(following))


def points_in_spans(history: DataFrame, spans: DataFrame) -> DataFrame:
    """Per span and player with a match in it: ``points``.

    Matches are summed by day first, so a player's days are copied to the spans of the
    pool, not every row.
    """
    days = (history.groupBy("element", *POOL, F.to_date("kickoff_time").alias("day"))
            .agg(F.sum("total_points").alias("points")))
    within = (F.col("day") >= F.col("snapshot_date")) & (
        F.col("next_date").isNull() | (F.col("day") < F.col("next_date")))
    return (days.join(spans.select(*SPAN).distinct(), POOL).where(within)
            .groupBy(*SPAN, "element").agg(F.sum("points").alias("points")))


def review_squads(saved: DataFrame, history: DataFrame, players: DataFrame, teams: DataFrame,
                  positions: DataFrame, rules: SquadRules | None = None) -> DataFrame:
    """Per saved squad: ``points`` its players scored until the next one was saved, and
    ``best_points`` of any valid squad of the players with a match in that time.

    A player listed twice counts once, and a squad without matches has 0 points.
    best_points is NULL where no valid squad exists.  Scenarios saved on the same dates
    share one search.
    """
    spans = save_table(saved_spans(saved), "saved-spans")
    scored = save_table(points_in_spans(history, spans), "points-in-spans")
    members = saved.select(*POOL, "scenario", "snapshot_date", "element").distinct()
    own = (members.join(spans, [*POOL, "scenario", "snapshot_date"])
           .join(scored.select(*POOL, "snapshot_date", F.col("next_date").alias("_next"), "element", "points"),
                 [*POOL, "snapshot_date", "element"])
           .where(F.col("next_date").eqNullSafe(F.col("_next")))
           .groupBy(*POOL, "scenario", "snapshot_date").agg(F.sum("points").alias("points")))
    # An open span gets an end of its own, so that it can be a group like the others.
    end = F.coalesce("next_date", F.lit("9999-12-31").cast("date")).alias("end")
    candidates = attach_player_dims(scored.select("element", "snapshot_date", end, "points"), players, teams,
                                    positions)
    best = (select_optimal(candidates, "points", group_cols=[*POOL, "snapshot_date", "end"], rules=rules)
            .groupBy(*POOL, "snapshot_date", "end").agg(F.sum("points").alias("best_points")))
    return (spans.join(own, [*POOL, "scenario", "snapshot_date"], "left").withColumn("end", end)
            .join(best, [*POOL, "snapshot_date", "end"], "left")
            .select(*POOL, "scenario", "snapshot_date", "next_date",
                    F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                    F.col("best_points").cast("long").alias("best_points")))
