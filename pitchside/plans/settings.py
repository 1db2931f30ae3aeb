"""Squads under the caller's own settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators import selection
from pitchside.operators.expected import DEFAULT_PRESET, PRESETS, Preset
from pitchside.operators.selection import DEFAULT_QUOTAS, SquadRules
from pitchside.plans.expected import scored_rows
from pitchside.plans.form import FORM_METRIC, FORM_ROUNDS, form_candidate_rows
from pitchside.sources.tables import Tables

POOL = ["league_id", "season"]


@dataclass(frozen=True)
class SquadSetting:
    """One way to choose a squad.

    With ``model``, players are valued by expected points under it; without,
    by their mean points over the pool's last ``rounds`` rounds.
    ``min_chance`` is the chance of playing that the latter then need.
    """
    name: str
    rules: SquadRules = field(default_factory=SquadRules)
    rounds: int = FORM_ROUNDS
    min_chance: int | None = None
    model: Preset | None = None


SHORT_FORM = SquadSetting("short_form", SquadRules({**DEFAULT_QUOTAS, "MNG": 1}, budget=1050), rounds=3)
OWN_EXPECTED = SquadSetting(
    "own_expected", SquadRules(budget=900, team_cap=2),
    model=replace(PRESETS[DEFAULT_PRESET], name="own_expected", rounds=10, min_chance=None,
                  aggregate="mean", score="step"))


def setting_squad(t: Tables, s: SquadSetting) -> DataFrame:
    """The optimal squad of every pool under one setting."""
    if s.model:
        rows, metric = scored_rows(t, [s.model]), "expected_points"
    else:
        rows, metric = form_candidate_rows(t, s.rounds, s.min_chance), FORM_METRIC
    rows = rows.select(*POOL, "element", "player_position", "team_name", "now_cost",
                       F.col(metric).alias("metric_value"))
    chosen = selection.select_optimal(rows, "metric_value", rules=s.rules)
    return chosen.select(F.lit(s.name).alias("setting"), "*")


def squads_by_settings(spark: SparkSession, folder: str,
                       settings: Sequence[SquadSetting] = (SHORT_FORM, OWN_EXPECTED)) -> DataFrame:
    """One squad per setting and pool, with its total.  A pool without a valid
    squad under a setting has no rows for it."""
    t = Tables(spark, folder)
    squads = reduce(DataFrame.unionByName, [setting_squad(t, s) for s in settings])
    squad = Window.partitionBy("setting", *POOL)  # as many rows as a squad has players
    return squads.withColumn("squad_total", F.sum("metric_value").over(squad))
