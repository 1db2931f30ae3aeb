"""Transfer jobs: from a saved squad to a better one, and through a season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import features, transfers
from pitchside.operators.history import last_rounds
from pitchside.operators.transfers import TransferTerms
from pitchside.plans.form import FORM_METRIC, FORM_ROUNDS, POOL
from pitchside.plans.history import unified_history
from pitchside.session import save_table
from pitchside.sources.tables import Tables


def latest_saved_squad(saved: DataFrame, scenario: str = "form_default") -> DataFrame:
    """The distinct (pool, element) of each pool's newest saved squad."""
    own = saved.where(F.col("scenario") == scenario)
    newest = own.groupBy(*POOL).agg(F.max("snapshot_date").alias("snapshot_date"))
    return own.join(newest, [*POOL, "snapshot_date"]).select(*POOL, "element").distinct()


def unified_form_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Form candidates over the history of both deliveries, tables and documents."""
    t = Tables(spark, folder)
    current = save_table(unified_history(spark, folder).select(*features.POINTS), "unified-history")
    return features.recent_candidates(last_rounds(current, FORM_ROUNDS), t.players, t.teams,
                                      t.positions, FORM_METRIC)


def transfer_plan(spark: SparkSession, folder: str, terms: TransferTerms = TransferTerms()) -> DataFrame:
    """Per pool, the transfers from the latest saved squad to one within ``terms.tolerance``
    points of the best: as few paid ones as possible, then the highest total."""
    return transfers.plan_transfers(unified_form_candidates(spark, folder),
                                    latest_saved_squad(Tables(spark, folder).saved_squads),
                                    FORM_METRIC, terms=terms)


def season_replay(spark: SparkSession, folder: str) -> DataFrame:
    """One squad per pool followed through the season: its swap before each round, the money
    left and the points it scored."""
    t = Tables(spark, folder)
    return transfers.replay_seasons(t.match_history, t.player_snapshots, t.players, t.teams, t.positions)
