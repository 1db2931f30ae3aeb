"""Jobs over squads saved by earlier runs: cost, order and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import reporting
from pitchside.operators.review import review_squads
from pitchside.plans.history import all_history
from pitchside.sources.tables import Tables


def squad_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved squad: number of players and total cost in millions."""
    return reporting.squad_cost(Tables(spark, folder).saved_squads)


def squad_order(spark: SparkSession, folder: str) -> DataFrame:
    """Saved squad rows re-numbered by position group, then metric."""
    t = Tables(spark, folder)
    return reporting.squad_order(t.saved_squads, t.players, t.positions)


def squad_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Players out and in between consecutive saved squads."""
    return reporting.squad_transfers(Tables(spark, folder).saved_squads)


def saved_squad_review(spark: SparkSession, folder: str) -> DataFrame:
    """The points every saved squad scored until the next one was saved, and the most any
    valid squad could have scored in that time."""
    t = Tables(spark, folder)
    return review_squads(t.saved_squads, all_history(t), t.players, t.teams, t.positions)


# -- reference SQL (DuckDB, tables as views by name) --------------------------

SQUAD_COST_SQL = """SELECT snapshot_date, league_id, season, scenario,
       CAST(count(*) AS BIGINT) AS n_players, sum(now_cost) / 10.0 AS cost
FROM saved_squads GROUP BY ALL"""

SQUAD_ORDER_SQL = """SELECT s.snapshot_date, s.league_id, s.season, s.scenario, s.element,
       pos.singular_name_short AS player_position, s.metric_value,
       CAST(row_number() OVER (
         PARTITION BY s.snapshot_date, s.league_id, s.season, s.scenario
         ORDER BY CASE pos.singular_name_short WHEN 'GKP' THEN 1 WHEN 'DEF' THEN 2
                  WHEN 'MID' THEN 3 WHEN 'FWD' THEN 4 END NULLS LAST,
                  s.metric_value, s.element) AS INTEGER) AS new_slot
FROM saved_squads s LEFT JOIN players p ON p.id = s.element
LEFT JOIN positions pos ON pos.id = p.element_type"""

SQUAD_TRANSFERS_SQL = """WITH dates AS (
  SELECT DISTINCT league_id, season, scenario, snapshot_date FROM saved_squads
), pairs AS (
  SELECT *, lag(snapshot_date) OVER (PARTITION BY league_id, season, scenario
                                     ORDER BY snapshot_date) AS previous_date
  FROM dates
), members AS (
  SELECT DISTINCT league_id, season, scenario, snapshot_date, element FROM saved_squads
)
SELECT p.league_id, p.season, p.scenario, p.snapshot_date, p.previous_date,
       'in' AS direction, m.element
FROM pairs p JOIN members m USING (league_id, season, scenario, snapshot_date)
WHERE p.previous_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM members o WHERE o.league_id = p.league_id AND o.season = p.season
    AND o.scenario = p.scenario AND o.snapshot_date = p.previous_date AND o.element = m.element)
UNION ALL
SELECT p.league_id, p.season, p.scenario, p.snapshot_date, p.previous_date,
       'out' AS direction, o.element
FROM pairs p JOIN members o ON o.league_id = p.league_id AND o.season = p.season
  AND o.scenario = p.scenario AND o.snapshot_date = p.previous_date
WHERE NOT EXISTS (
  SELECT 1 FROM members m WHERE m.league_id = p.league_id AND m.season = p.season
    AND m.scenario = p.scenario AND m.snapshot_date = p.snapshot_date AND m.element = o.element)"""
