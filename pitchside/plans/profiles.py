"""Per-player profile jobs: star joins, means, medians and simple flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import scoring
from pitchside.operators import features, history, stars
from pitchside.operators.relational import filter_thresholds
from pitchside.plans.sql_common import CURRENT_HISTORY, TYPED_MEASURES, decimal_sql
from pitchside.sources.tables import Tables

POOL = ["league_id", "season"]


def stats_star(spark: SparkSession, folder: str) -> DataFrame:
    """Typed history joined to players, clubs by team id and positions."""
    t = Tables(spark, folder)
    return stars.stats_star(t.match_history, t.players, t.teams, t.positions).select(
        "element", "fixture", "league_id", "season", "round", "minutes", "total_points",
        "expected_goals", "expected_assists", "expected_goals_conceded", "now_cost",
        "team_name", "player_position")


def mean_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and position, the mean of each match measure."""
    t = Tables(spark, folder)
    return features.mean_profile(t.match_history, t.players, t.positions)


def median_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per player, the exact median of seven match measures."""
    t = Tables(spark, folder)
    return features.median_profile(t.match_history, t.players, t.teams, t.positions)


def approx_median_profile(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per player, approximate medians (``percentile_approx``) for histories
    too long to sort per player; rank error about 1/accuracy."""
    t = Tables(spark, folder)
    return features.median_profile(
        t.match_history, t.players, t.teams, t.positions,
        measures=("expected_goals", "expected_assists", "expected_goals_conceded", "minutes",
                  "total_points"), accuracy=accuracy
    ).select("element", "expected_goals", "expected_assists", "expected_goals_conceded",
             "minutes", "total_points")


def enrich_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean profiles with current cost, club and names attached (left joins)."""
    t = Tables(spark, folder)
    scored = features.mean_profile(t.match_history, t.players, t.positions)
    return features.enrich_scores(scored, t.players, t.teams).select(
        "element", "player_position", "total_points", "web_name", "now_cost", "team_name")


def indicator_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per current history row: expected clean sheet and played flags."""
    h = history.with_parsed_measures(history.dedupe_history(Tables(spark, folder).match_history))
    return h.select("element", "fixture",
                    scoring.expected_clean_sheet_flag("expected_goals_conceded").alias("exp_cs_ind"),
                    scoring.played_flag("minutes").alias("played"))


def appearance_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per current history row: 2 for 60+ minutes, 1 for any, else 0."""
    h = history.dedupe_history(Tables(spark, folder).match_history)
    return h.select("element", "fixture", "minutes",
                    scoring.appearance_points("minutes").alias("appearance_points"))


def available_players(spark: SparkSession, folder: str, min_chance: int | None = 75) -> DataFrame:
    """Players whose chance of playing next round is at least ``min_chance``
    (NULL fails); ``None`` keeps everyone."""
    p = Tables(spark, folder).players.select("id", *POOL, "web_name",
                                             "chance_of_playing_next_round")
    thresholds = None if min_chance is None else {"chance_of_playing_next_round": min_chance}
    return filter_thresholds(p, thresholds)


def player_lookup(spark: SparkSession, folder: str, element: int | None = None,
                  limit: int | None = 20) -> DataFrame:
    """One player's current history in round order, first ``limit`` rows.

    Without an explicit ``element`` the player with the most current rows
    (distinct matches; ties: smallest id) is looked up.
    """
    raw = Tables(spark, folder).match_history
    if element is None:
        # One scalar from a narrow aggregate (distinct matches per player);
        # the lookup below then filters by a literal, which reaches the scan.
        top = (raw.groupBy("element").agg(F.count_distinct("fixture").alias("_n"))
               .orderBy(F.col("_n").desc(), F.col("element")).first())
        if top is None:
            return spark.createDataFrame([], "rank int, element bigint, fixture bigint, round int, "
                                             "kickoff_time string, minutes int, total_points int")
        element = top["element"]
    rows = history.dedupe_history(raw.where(F.col("element") == F.lit(element)))
    ordered = rows.select("element", "fixture", "round", "kickoff_time", "minutes", "total_points")
    w = Window.partitionBy("element").orderBy("round", "kickoff_time", "fixture")
    ranked = ordered.withColumn("rank", F.row_number().over(w).cast("int"))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(limit))
    return ranked.select("rank", "element", "fixture", "round", "kickoff_time", "minutes",
                         "total_points")


# -- reference SQL (DuckDB, tables as views by name) --------------------------

STATS_STAR_SQL = f"""WITH {CURRENT_HISTORY},
h AS (SELECT element, fixture, round, minutes, total_points, {TYPED_MEASURES}
      FROM current_history)
SELECT h.element, h.fixture, p.league_id, p.season, h.round, h.minutes, h.total_points,
       h.expected_goals, h.expected_assists, h.expected_goals_conceded, p.now_cost,
       t.name AS team_name, pos.singular_name_short AS player_position
FROM h JOIN players p ON p.id = h.element
JOIN teams t ON t.league_id = p.league_id AND t.season = p.season AND t.id = p.team
JOIN positions pos ON pos.id = p.element_type"""

MEAN_PROFILE_SQL = f"""WITH {CURRENT_HISTORY},
h AS (SELECT element, minutes, total_points, {TYPED_MEASURES} FROM current_history)
SELECT h.element, pos.singular_name_short AS player_position, avg(h.minutes) AS minutes,
       avg(h.total_points) AS total_points, avg(h.expected_goals) AS expected_goals,
       avg(h.expected_assists) AS expected_assists,
       avg(h.expected_goals_conceded) AS expected_goals_conceded
FROM h JOIN players p ON p.id = h.element JOIN positions pos ON pos.id = p.element_type
GROUP BY ALL"""

MEDIAN_PROFILE_SQL = f"""WITH {CURRENT_HISTORY},
h AS (SELECT element, minutes, total_points, goals_scored, assists, {TYPED_MEASURES}
      FROM current_history),
per AS (
  SELECT element, median(expected_goals) AS expected_goals,
         median(expected_assists) AS expected_assists,
         median(expected_goals_conceded) AS expected_goals_conceded,
         median(CAST(minutes AS DOUBLE)) AS minutes,
         median(CAST(total_points AS DOUBLE)) AS total_points,
         median(CAST(goals_scored AS DOUBLE)) AS goals_scored,
         median(CAST(assists AS DOUBLE)) AS assists
  FROM h GROUP BY element
)
SELECT per.element, pos.singular_name_short AS player_position, p.now_cost, p.web_name,
       t.name AS team_name, per.expected_goals, per.expected_assists,
       per.expected_goals_conceded, per.minutes, per.total_points, per.goals_scored,
       per.assists
FROM per JOIN players p ON p.id = per.element
JOIN teams t ON t.league_id = p.league_id AND t.season = p.season AND t.id = p.team
JOIN positions pos ON pos.id = p.element_type"""

ENRICH_SCORES_SQL = f"""WITH scored AS ({MEAN_PROFILE_SQL})
SELECT s.element, s.player_position, s.total_points, p.web_name, p.now_cost,
       t.name AS team_name
FROM scored s LEFT JOIN players p ON p.id = s.element
LEFT JOIN teams t ON t.league_id = p.league_id AND t.season = p.season AND t.id = p.team"""

INDICATOR_FLAGS_SQL = f"""WITH {CURRENT_HISTORY}
SELECT element, fixture,
       CAST(CASE WHEN {decimal_sql("expected_goals_conceded")} < 1 THEN 1 ELSE 0 END AS INTEGER)
         AS exp_cs_ind,
       CAST(CASE WHEN minutes > 0 THEN 1 ELSE 0 END AS INTEGER) AS played
FROM current_history"""

APPEARANCE_POINTS_SQL = f"""WITH {CURRENT_HISTORY}
SELECT element, fixture, minutes,
       CAST(CASE WHEN minutes >= 60 THEN 2 WHEN minutes > 0 THEN 1 ELSE 0 END AS INTEGER)
         AS appearance_points
FROM current_history"""

AVAILABLE_PLAYERS_SQL = """SELECT id, league_id, season, web_name, chance_of_playing_next_round
FROM players WHERE chance_of_playing_next_round >= 75"""

PLAYER_LOOKUP_SQL = f"""WITH {CURRENT_HISTORY},
target AS (SELECT element FROM current_history GROUP BY element
           ORDER BY count(*) DESC, element LIMIT 1),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY round, kickoff_time, fixture) AS INTEGER) AS rank,
         element, fixture, round, kickoff_time, minutes, total_points
  FROM current_history WHERE element = (SELECT element FROM target)
)
SELECT * FROM ranked WHERE rank <= 20"""
