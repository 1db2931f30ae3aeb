"""Publishing: dated CSV snapshots, text reports, squad cost, ordering and
transfers between saved squads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.functions.rounding import round_half_even
from pitchside.operators.selection import order_slots

#: Keeps spaces, quotes, backslashes, empty text and NULL as they are.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": "\\N", "escape": '"'}

REPORT_POSITIONS = ("GKP", "DEF", "MID", "FWD")


def write_snapshot(squad: DataFrame, path: str, snapshot_date: dt.date | str) -> None:
    """Write ``squad`` as CSV with a header under ``path/snapshot_date=...``.

    Only that date's folder is replaced, also by an empty squad; snapshots of
    other dates stay.
    """
    squad.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path}/snapshot_date={snapshot_date}")


def read_snapshots(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot folder back exactly, with an explicit schema that has
    snapshot_date."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path).select(*schema.fieldNames())


def squad_report(squad: DataFrame, metric: str = "mean_ppg_7", group_cols=("league_id", "season"),
                 name_col: str = "web_name", team_col: str = "team_name",
                 position_col: str = "player_position", cost_col: str = "now_cost",
                 slot_col: str = "slot", metric_label: str = "Points per Game") -> DataFrame:
    """One text per squad: a heading per position (even an empty one), then
    one block per player in slot order, then a blank line."""
    block = F.format_string(
        "| %s | %s |\n| Cost: %.1fm | " + metric_label + ": %.2f |\n\n",
        F.col(name_col), F.col(team_col), F.col(cost_col) / F.lit(10.0),
        round_half_even(metric, 2))
    per_player = squad.select(*group_cols, position_col, slot_col, block.alias("_block"))
    grouped = (per_player.groupBy(*group_cols)
               .agg(F.collect_list(F.struct(position_col, slot_col, "_block")).alias("_rows")))
    def of_position(pos: str):
        return lambda r: r[position_col] == F.lit(pos)

    parts = []
    for pos in REPORT_POSITIONS:
        rows = F.array_sort(F.filter("_rows", of_position(pos)))
        parts.append(F.concat(F.lit(f"The {pos}s selected are:\n"),
                              F.array_join(F.transform(rows, lambda r: r["_block"]), ""),
                              F.lit("\n")))
    return grouped.select(*group_cols, F.concat(*parts).alias("report"))


def squad_cost(saved: DataFrame, keys=("snapshot_date", "league_id", "season", "scenario")) -> DataFrame:
    """Per saved squad: players and total cost in millions (summed in tenths)."""
    return (saved.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_players"),
                 (F.sum("now_cost") / F.lit(10.0)).alias("cost")))


def squad_order(saved: DataFrame, players: DataFrame, positions: DataFrame) -> DataFrame:
    """Re-number saved rows: GKP, DEF, MID, FWD, then others and NULL; then
    metric ascending (unrounded); then element."""
    pos = (players.select(F.col("id").alias("element"), "element_type")
           .join(positions.select(F.col("id").alias("element_type"),
                                  F.col("singular_name_short").alias("player_position")),
                 "element_type", "left").drop("element_type"))
    keys = ("snapshot_date", "league_id", "season", "scenario")
    df = saved.join(pos, "element", "left")
    out = order_slots(df, "metric_value", group_cols=keys, slot="new_slot")
    return out.select(*keys, "element", "player_position", "metric_value", "new_slot")


def squad_transfers(saved: DataFrame) -> DataFrame:
    """Per (league, season, scenario) and snapshot date: players out (in the
    previous squad, not this one) and in (the reverse).  True set
    differences via anti-joins; the first date gives no rows."""
    group = ["league_id", "season", "scenario"]
    dates = saved.select(*group, "snapshot_date").distinct()
    prev = dates.withColumn(
        "previous_date",
        F.lag("snapshot_date").over(Window.partitionBy(*group).orderBy("snapshot_date")))
    pairs = prev.where(F.col("previous_date").isNotNull())
    members = saved.select(*group, "snapshot_date", "element").distinct()
    cur = pairs.join(members, [*group, "snapshot_date"], "inner")
    old = pairs.join(members.withColumnRenamed("snapshot_date", "previous_date"),
                     [*group, "previous_date"], "inner")
    key = [*group, "snapshot_date", "previous_date", "element"]
    went_in = cur.join(old, key, "left_anti").withColumn("direction", F.lit("in"))
    went_out = old.join(cur, key, "left_anti").withColumn("direction", F.lit("out"))
    return (went_in.unionByName(went_out)
            .select(*group, "snapshot_date", "previous_date", "direction", "element"))
