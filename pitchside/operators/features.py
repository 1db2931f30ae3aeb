"""Per-player features: recent form, mean and median profiles, trailing form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.history import (dedupe_history, last_rounds, recent_history,
                                         saved_current, with_parsed_measures)
from pitchside.operators.stars import (STATS_MEASURES, attach_player_dims, club_by_id,
                                       player_dim, position_dim)

POOL = ("league_id", "season")
POINTS = ("element", *POOL, "round", "total_points")


def points_per_game(history: DataFrame, n: int = 7) -> DataFrame:
    """Per player, mean total_points over the pool's last ``n`` rounds.

    The divisor is the rows present: zero-minute rows count, a double round
    counts twice.  Aggregated per element with map-side partial sums.
    """
    return (recent_history(history, n, POINTS)
            .groupBy("element", *POOL)
            .agg(F.count(F.lit(1)).alias("matches"), F.avg("total_points").alias("mean_ppg")))


def points_per_game_current(current: DataFrame, n: int = 7) -> DataFrame:
    """As ``points_per_game`` over an already current (deduplicated) table."""
    return (last_rounds(current, n).groupBy("element", *POOL)
            .agg(F.count(F.lit(1)).alias("matches"), F.avg("total_points").alias("mean_ppg")))


def attach_form(history: DataFrame, n: int = 7, name: str | None = None) -> DataFrame:
    """Each recent row with its player's mean points over the window."""
    name = name or f"mean_ppg_{n}"
    recent = recent_history(history, n, (*POINTS, "fixture"))
    return recent.withColumn(name, F.avg("total_points").over(Window.partitionBy("element")))


def form_candidates(history: DataFrame, players: DataFrame, teams: DataFrame,
                    positions: DataFrame, n: int = 7, metric: str = "mean_ppg_7") -> DataFrame:
    """One candidate row per player with history in the pool's last ``n`` rounds."""
    return recent_candidates(recent_history(history, n, POINTS), players, teams, positions, metric)


def recent_candidates(recent: DataFrame, players: DataFrame, teams: DataFrame,
                      positions: DataFrame, metric: str = "mean_ppg_7") -> DataFrame:
    """One candidate row per player of ``recent``, rows that all count for the mean.

    Equivalent to the star join of recent rows followed by a distinct over
    the player columns, but the mean is computed per element first so the
    dimension joins see one row per player.
    """
    form = recent.groupBy("element").agg(F.avg("total_points").alias(metric))
    return attach_player_dims(form, players, teams, positions).select(
        "element", *POOL, "web_name", "now_cost", "player_position", "team_name",
        "chance_of_playing_next_round", metric)


def distinct_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates plus, on every row, the pool's number of distinct clubs.

    The count is a grouped aggregate (one row per pool) joined back, so a
    pool with very many players is never gathered into one task."""
    clubs = (candidates.groupBy(*POOL)
             .agg(F.count_distinct("team_name").cast("bigint").alias("distinct_teams")))
    return candidates.join(clubs, list(POOL), "inner")


def mean_profile(history: DataFrame, players: DataFrame, positions: DataFrame) -> DataFrame:
    """Per (element, position): means of minutes, points and expected measures.
    NULLs are skipped; an all-NULL measure gives NULL."""
    cols = ("minutes", "total_points", "expected_goals", "expected_assists",
            "expected_goals_conceded")
    h = with_parsed_measures(dedupe_history(history))
    per = h.groupBy("element").agg(*[F.avg(c).alias(c) for c in cols])
    dims = (player_dim(players).select("element", "element_type")
            .join(position_dim(positions), "element_type", "inner"))
    return per.join(dims, "element", "inner").select("element", "player_position", *cols)


MEDIAN_MEASURES = ("expected_goals", "expected_assists", "expected_goals_conceded", "minutes",
                   "total_points", "goals_scored", "assists")


def median_profile(history: DataFrame, players: DataFrame, teams: DataFrame,
                   positions: DataFrame, measures=MEDIAN_MEASURES,
                   accuracy: int | None = None) -> DataFrame:
    """Per player of the scoring star: exact medians (an even count gives the
    mean of the middle two), NULLs skipped.

    With ``accuracy`` the medians are ``percentile_approx`` values instead:
    each is a value of the column whose rank is within about n/accuracy of
    the median's, computed from a bounded sketch rather than a full sort of
    every player's rows.
    """
    def med(m: str):
        c = F.col(m).cast("double")
        return F.median(c) if accuracy is None else F.percentile_approx(c, 0.5, accuracy)

    h = with_parsed_measures(dedupe_history(history)).select("element", *STATS_MEASURES)
    per = h.groupBy("element").agg(*[med(m).alias(m) for m in measures])
    return attach_player_dims(per, players, teams, positions, club_key="team").select(
        "element", "player_position", "now_cost", "web_name", "team_name", *measures)


def enrich_scores(scored: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Left join current cost, club and names onto scored player rows."""
    p = players.select(F.col("id").alias("element"), "web_name", "now_cost", "team", *POOL)
    return (scored.join(p, "element", "left")
            .join(club_by_id(teams), [*POOL, "team"], "left"))


def rounds_ahead(current: DataFrame, later: int) -> DataFrame:
    """Every player's ``matches`` and ``points`` of each round, once for the round
    itself and once for each of the ``later`` rounds after it (``target``).

    Rounds are summed first and dealt by player, so the copies stay in the task
    that makes them, also when they are then grouped by player and target.
    """
    return (current.groupBy("element", *POOL, "round")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("total_points").alias("points"))
            .repartition("element")
            .withColumn("target", F.explode(F.sequence("round", F.col("round") + later))))


def season_form_table(history: DataFrame, n: int = 7) -> DataFrame:
    """Per player and round r of the pool: mean points over the player's rows
    in rounds r-n+1..r, for every round r present in the pool's current history."""
    current = saved_current(history, POINTS)
    rounds = current.select(*POOL, F.col("round").alias("target")).distinct()
    return (rounds_ahead(current, n - 1).groupBy("element", *POOL, "target")
            .agg(F.sum("matches").alias("matches"),
                 (F.sum("points") / F.sum("matches")).alias("form"))
            .join(rounds, [*POOL, "target"])
            .select("element", *POOL, F.col("target").alias("round"), "matches", "form"))
