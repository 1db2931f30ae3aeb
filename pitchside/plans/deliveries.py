"""From raw documents to typed dimensions and squads.

A service delivers one document per pool that lists players, clubs and
positions, and one per player with their matches.  Fetches fail, are cut short
and are repeated, so every job here uses the newest good document and records
what it could not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators import reporting, selection
from pitchside.operators.history import latest_per_key, recent_history
from pitchside.operators.relational import rename_and_drop
from pitchside.plans.form import FORM_METRIC, FORM_ROUNDS, POOL, present_form_squad
from pitchside.session import run_dir
from pitchside.sources import dimensions, documents
from pitchside.sources.tables import read_table


def save_dimensions(spark: SparkSession, docs: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write ``out``/players, teams and positions from each pool's newest good document,
    and ``out``/unusable_dimensions with every bad one; return the three tables."""
    dimensions.parse_dimension_documents(docs).write.parquet(f"{out}/dimension_documents")
    parsed = spark.read.parquet(f"{out}/dimension_documents")
    (parsed.where("reason IS NOT NULL").select("doc_id", *POOL, "fetched_at", "reason")
     .write.parquet(f"{out}/unusable_dimensions"))
    newest = dimensions.newest_dimensions(parsed)
    for name in dimensions.SECTIONS:
        dimensions.dimension_table(newest, name).write.parquet(f"{out}/{name}")
    return {name: spark.read.parquet(f"{out}/{name}") for name in dimensions.SECTIONS}


def read_dimensions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the dimension documents into typed tables of players, clubs and positions.

    Returns one row per item of any of them: section, pool, id, name (a player's
    web name, a club's name, a position's short name) and fetched_at.
    """
    tables = save_dimensions(spark, read_table(spark, folder, "dimension_docs"),
                             out or run_dir(spark, "dimensions"))
    names = {"players": "web_name", "teams": "name", "positions": "singular_name_short"}
    players, teams, positions = [
        tables[section].select(F.lit(section).alias("section"), *POOL, "id",
                               F.col(name).alias("name"), "fetched_at")
        for section, name in names.items()]
    return players.union(teams).union(positions)


def squad_from_documents(spark: SparkSession, folder: str, out: str | None = None,
                         snapshot_date: dt.date | None = None) -> DataFrame:
    """The optimal squad of every pool by form, from raw documents alone.

    ``out`` gets the typed players, teams and positions, the parsed documents, a
    dated snapshot of the squads and what is left out: ``pools_left_out`` (no good
    dimension document) and ``players_left_out`` (listed players without a good
    document of their own, with the reason of the newest bad one, or
    ``no_document``).  The form window counts back from the highest round of the
    listed players' matches.
    """
    out = out or run_dir(spark, "squad_from_documents")
    dimension_docs = read_table(spark, folder, "dimension_docs")
    player_docs = read_table(spark, folder, "player_docs")
    tables = save_dimensions(spark, dimension_docs, out)
    players = tables["players"].withColumnRenamed("id", "element")
    (dimension_docs.select(*POOL).union(player_docs.select(*POOL)).distinct()
     .join(players.select(*POOL).distinct(), POOL, "left_anti").write.parquet(f"{out}/pools_left_out"))

    parsed = documents.save_parsed(player_docs, f"{out}/player_documents")
    last_reason = parsed.groupBy("element", *POOL).agg(
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.max_by("reason", F.struct("fetched_at", "doc_id")).alias("reason"))
    (players.select("element", *POOL, "web_name").join(last_reason, ["element", *POOL], "left")
     .where("coalesce(good, 0) = 0")
     .select("element", *POOL, "web_name", F.coalesce("reason", F.lit("no_document")).alias("reason"))
     .write.parquet(f"{out}/players_left_out"))

    rows = (documents.document_rows(documents.newest_documents(parsed))
            .join(players.select("element", *POOL), ["element", *POOL], "left_semi"))
    form = (recent_history(rows, FORM_ROUNDS, ["element", *POOL, "round", "total_points"])
            .groupBy("element", *POOL).agg(F.avg("total_points").alias(FORM_METRIC)))
    clubs = latest_per_key(tables["teams"], [*POOL, "code"], [F.col("id")])  # one club per code
    clubs = rename_and_drop(clubs, {"code": "team_code", "name": "team_name"}, ["id", "fetched_at"])
    positions = rename_and_drop(tables["positions"], {"id": "element_type", "singular_name_short": "player_position"},
                                ["fetched_at"])
    candidates = (form.join(players, ["element", *POOL]).join(clubs, [*POOL, "team_code"])
                  .join(positions, [*POOL, "element_type"]))
    chosen = selection.order_slots(selection.select_optimal(candidates, FORM_METRIC), FORM_METRIC)
    total = F.sum(FORM_METRIC).over(Window.partitionBy(*POOL))  # over one squad
    present_form_squad(chosen.withColumn("squad_total", total), ["squad_total"]).write.parquet(f"{out}/squad")
    squad = spark.read.parquet(f"{out}/squad")
    reporting.write_snapshot(squad, f"{out}/snapshots", snapshot_date or dt.date.today())
    return squad


# -- reference SQL (DuckDB, tables as views by name) --------------------------

READ_DIMENSIONS_SQL = """WITH docs AS (
  SELECT *, json_valid(body) AND json_type(body, '$.elements') = 'ARRAY'
            AND json_type(body, '$.teams') = 'ARRAY'
            AND json_type(body, '$.element_types') = 'ARRAY' AS complete
  FROM dimension_docs WHERE status = 200 AND body IS NOT NULL
), newest AS (
  SELECT * FROM docs WHERE complete
  QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY fetched_at DESC, doc_id DESC) = 1
), players_of AS (
  SELECT *, unnest(from_json(json_extract(body, '$.elements'),
                             '[{"id": "BIGINT", "web_name": "VARCHAR"}]')) AS item FROM newest
), teams_of AS (
  SELECT *, unnest(from_json(json_extract(body, '$.teams'),
                             '[{"id": "BIGINT", "name": "VARCHAR"}]')) AS item FROM newest
), positions_of AS (
  SELECT *, unnest(from_json(json_extract(body, '$.element_types'),
                             '[{"id": "BIGINT", "singular_name_short": "VARCHAR"}]')) AS item FROM newest
)
SELECT 'players' AS section, league_id, season, item.id AS id, item.web_name AS name, fetched_at
FROM players_of
UNION ALL SELECT 'teams', league_id, season, item.id, item.name, fetched_at FROM teams_of
UNION ALL SELECT 'positions', league_id, season, item.id, item.singular_name_short, fetched_at
FROM positions_of"""
