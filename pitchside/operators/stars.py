"""Star joins of match history with the player, club and position dimensions.

Dimension tables are small (one row per player, club or position); Spark's
size-checked join selection and adaptive execution decide at run time
whether to broadcast them, and fall back to a shuffle join otherwise.
Where a result needs one row per player, history is aggregated *before* the
dimension joins, so the joins see players rather than matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.history import dedupe_history, with_parsed_measures

POOL = ("league_id", "season")


def player_dim(players: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return players.select(F.col("id").alias("element"), "web_name", "element_type", "team",
                          "team_code", "now_cost", "chance_of_playing_next_round",
                          *POOL, *extra)


def club_by_code(teams: DataFrame) -> DataFrame:
    return teams.select(*POOL, F.col("code").alias("team_code"), F.col("name").alias("team_name"))


def club_by_id(teams: DataFrame) -> DataFrame:
    return teams.select(*POOL, F.col("id").alias("team"), F.col("name").alias("team_name"))


def position_dim(positions: DataFrame) -> DataFrame:
    return positions.select(F.col("id").alias("element_type"),
                            F.col("singular_name_short").alias("player_position"),
                            "squad_select")


def attach_player_dims(per_player: DataFrame, players: DataFrame, teams: DataFrame,
                       positions: DataFrame, club_key: str = "team_code",
                       how: str = "inner") -> DataFrame:
    """Join rows keyed by ``element`` to players, clubs (same pool, by
    ``team_code`` or ``team`` id) and positions.  The player's pool wins
    over any pool columns on the left."""
    left = per_player.drop(*[c for c in POOL if c in per_player.columns])
    clubs = club_by_code(teams) if club_key == "team_code" else club_by_id(teams)
    return (left.join(player_dim(players), "element", how)
            .join(clubs, [*POOL, club_key], how)
            .join(position_dim(positions), "element_type", how))


def form_star(history: DataFrame, players: DataFrame, teams: DataFrame,
              positions: DataFrame) -> DataFrame:
    """Current history joined to players (element = id), clubs (same pool,
    team_code = code) and positions.  Unknown players, clubs or positions
    drop the row."""
    h = dedupe_history(history).select("element", "fixture", "round", "total_points")
    return attach_player_dims(h, players, teams, positions).select(
        "element", "fixture", "league_id", "season", "round", "total_points", "web_name",
        "now_cost", "chance_of_playing_next_round", "team_name", "player_position",
        "squad_select")


STATS_MEASURES = ("minutes", "total_points", "expected_goals", "expected_assists",
                  "expected_goals_conceded", "goals_scored", "assists")


def stats_star(history: DataFrame, players: DataFrame, teams: DataFrame,
               positions: DataFrame) -> DataFrame:
    """Current history with measures parsed, joined to players, clubs by
    team id (same pool) and positions.  History keeps the bare names of
    clashing columns (minutes, value)."""
    h = with_parsed_measures(dedupe_history(history)).select(
        "element", "fixture", "round", "kickoff_time", *STATS_MEASURES)
    return attach_player_dims(h, players, teams, positions, club_key="team").select(
        "element", "fixture", "league_id", "season", "round", "kickoff_time", *STATS_MEASURES,
        "now_cost", "team_name", "player_position", "web_name", "chance_of_playing_next_round")
