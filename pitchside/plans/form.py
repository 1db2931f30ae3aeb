"""Form pipeline: the best squad by mean points over each pool's last rounds.

Every job here is a function of ``(spark, folder)`` that reads the tables
of one data folder and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.rounding import round_half_even
from pitchside.operators import features, history, reporting, selection, stars
from pitchside.operators.relational import filter_thresholds
from pitchside.operators.selection import SquadRules
from pitchside.plans.sql_common import CURRENT_HISTORY, recent_sql
from pitchside.session import run_dir, shared_dir
from pitchside.sources.tables import Tables

POOL = ["league_id", "season"]
FORM_ROUNDS = 7
FORM_METRIC = "mean_ppg_7"


def form_candidate_rows(t: Tables, n: int = FORM_ROUNDS, min_chance: int | None = None) -> DataFrame:
    cands = features.form_candidates(t.match_history, t.players, t.teams, t.positions, n,
                                     FORM_METRIC)
    if min_chance is not None:
        cands = filter_thresholds(cands, {"chance_of_playing_next_round": min_chance})
    return cands


def optimal_form_squad(t: Tables, rules: SquadRules | None = None,
                       min_chance: int | None = None) -> DataFrame:
    """Selected rows (unrounded metric) with slot numbers."""
    chosen = selection.select_optimal(form_candidate_rows(t, min_chance=min_chance), FORM_METRIC,
                                      rules=rules)
    return selection.order_slots(chosen, FORM_METRIC)


FORM_SQUAD_COLUMNS = ["league_id", "season", "slot", "element", "web_name", "team_name",
                      "player_position", "now_cost", "chance_of_playing_next_round", FORM_METRIC]


def present_form_squad(squad: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    return squad.select(*FORM_SQUAD_COLUMNS, *more).withColumn(FORM_METRIC,
                                                               round_half_even(FORM_METRIC, 2))


# -- jobs ---------------------------------------------------------------------

def recent_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current history rows in each pool's last 7 rounds."""
    return (history.recent_history(Tables(spark, folder).match_history, FORM_ROUNDS)
            .select("element", "fixture", *POOL, "round", "total_points", "minutes"))


def window_start_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per pool, the earliest match date in the last 5 rounds."""
    return history.window_start_date(Tables(spark, folder).match_history, 5)


def points_per_game_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per player, mean points over the pool's last 7 rounds."""
    return features.points_per_game(Tables(spark, folder).match_history, FORM_ROUNDS)


def attach_form_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recent rows with the player's mean points over the window."""
    return (features.attach_form(Tables(spark, folder).match_history, FORM_ROUNDS)
            .select("element", "fixture", "round", "total_points", FORM_METRIC))


def form_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """History joined to players, clubs and positions."""
    t = Tables(spark, folder)
    return stars.form_star(t.match_history, t.players, t.teams, t.positions)


def distinct_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """One candidate row per player, with the pool's distinct club count."""
    shared_dir(spark)
    # The candidates feed both the rows and the per-pool club count; they
    # are one row per player, so they are materialised once.
    return features.distinct_candidates(form_candidate_rows(Tables(spark, folder)).checkpoint())


def form_squad(spark: SparkSession, folder: str, snapshot_date: dt.date | None = None,
               snapshot_path: str | None = None) -> DataFrame:
    """The optimal squad per pool by mean points over the last 7 rounds
    (budget 1000, 2/5/5/3/0, at most 3 per club).  The squad is also
    written as a dated CSV snapshot."""
    path = snapshot_path or f"{run_dir(spark, 'form_squad')}/snapshots"
    squad = present_form_squad(optimal_form_squad(Tables(spark, folder))).checkpoint()
    reporting.write_snapshot(squad, path, snapshot_date or dt.date.today())
    return squad


def available_form_squad(spark: SparkSession, folder: str) -> DataFrame:
    """The form squad chosen only from players with chance of playing >= 75."""
    squad = optimal_form_squad(Tables(spark, folder), min_chance=75)
    return present_form_squad(squad).select(
        "league_id", "season", "slot", "element", "player_position", "team_name", "now_cost",
        "chance_of_playing_next_round", FORM_METRIC)


def scenario_squads(spark: SparkSession, folder: str) -> DataFrame:
    """Form squads for every pool under every mean_ppg_7 scenario, in one job."""
    t = Tables(spark, folder)
    chosen = selection.select_optimal(form_candidate_rows(t), FORM_METRIC,
                                      scenarios=t.scenarios, metric_name=FORM_METRIC)
    ordered = selection.order_slots(chosen, FORM_METRIC, group_cols=[*POOL, "scenario"])
    return ordered.select(*POOL, "scenario", "slot", "element", "player_position", "team_name",
                          "now_cost", F.col(FORM_METRIC).alias("metric_value"))


def greedy_squad(spark: SparkSession, folder: str) -> DataFrame:
    """The squad a greedy scan by mean points picks (position room, club cap,
    no budget)."""
    picked = selection.select_greedy(form_candidate_rows(Tables(spark, folder)), FORM_METRIC)
    return picked.select(*POOL, "pick", "element", "player_position", "team_name", "now_cost",
                         FORM_METRIC)


def top_by_quota_squad(spark: SparkSession, folder: str) -> DataFrame:
    """Best players per position up to each quota, ignoring cost and club."""
    top = selection.select_top_by_quota(form_candidate_rows(Tables(spark, folder)), FORM_METRIC)
    return top.select(*POOL, "player_position", F.col("rank").cast("int").alias("rank"),
                      "element", "now_cost", FORM_METRIC)


def selection_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per pool: optimal vs greedy total, greedy cost and whether it fits the budget."""
    t = Tables(spark, folder)
    shared_dir(spark)
    # Both selections read the same candidates; materialise them once.
    cands = form_candidate_rows(t).checkpoint()
    pools = cands.select(*POOL).distinct()
    opt = (selection.select_optimal(cands, FORM_METRIC).groupBy(*POOL)
           .agg(F.sum(FORM_METRIC).alias("optimal_total")))
    gr = (selection.select_greedy(cands, FORM_METRIC).groupBy(*POOL)
          .agg(F.sum(FORM_METRIC).alias("greedy_total"),
               F.sum("now_cost").cast("bigint").alias("greedy_cost")))
    return (pools.join(opt, POOL, "left").join(gr, POOL, "left")
            .withColumn("greedy_within_budget",
                        F.col("greedy_cost") <= F.lit(selection.DEFAULT_BUDGET)))


SNAPSHOT_COLUMNS = ["snapshot_date", "league_id", "season", "slot", "element", "web_name",
                    "now_cost", "player_position", "team_name", "chance_of_playing_next_round",
                    FORM_METRIC]


def write_snapshot_job(spark: SparkSession, folder: str,
                       snapshot_date: dt.date | None = None) -> DataFrame:
    """Write the form squad as a dated CSV snapshot and read the folder back."""
    squad = present_form_squad(optimal_form_squad(Tables(spark, folder)))
    day = snapshot_date or dt.date.today()
    rows = squad.select(F.lit(day).alias("snapshot_date"), *FORM_SQUAD_COLUMNS)
    schema = rows.select(*SNAPSHOT_COLUMNS).schema
    path = f"{run_dir(spark, 'snapshots')}/form_squad"
    reporting.write_snapshot(squad.select(*SNAPSHOT_COLUMNS[1:]), path, day)
    return reporting.read_snapshots(spark, path, schema)


def squad_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """One text report per pool's selected form squad."""
    squad = optimal_form_squad(Tables(spark, folder))
    return reporting.squad_report(squad, FORM_METRIC)


def squad_changes_since_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers from the latest saved form squad of each pool to the newly
    selected form squad: one row per player out or in."""
    t = Tables(spark, folder)
    shared_dir(spark)
    # The new squad feeds both directions; materialise it once.
    new = optimal_form_squad(t).select(*POOL, "element", "player_position",
                                       "team_name").checkpoint()
    saved = t.saved_squads.where(F.col("scenario") == F.lit("form_default"))
    latest = saved.groupBy(*POOL).agg(F.max("snapshot_date").alias("snapshot_date"))
    old = (saved.join(latest, [*POOL, "snapshot_date"], "inner")
           .join(new.select(*POOL).distinct(), POOL, "left_semi")  # pools with a new squad
           .select(*POOL, "snapshot_date", "element"))
    dates = latest.withColumnRenamed("snapshot_date", "saved_date")
    went_out = (old.join(new, [*POOL, "element"], "left_anti")
                .withColumn("direction", F.lit("out")).drop("snapshot_date"))
    went_in = (new.join(latest, POOL, "left_semi")
               .join(old, [*POOL, "element"], "left_anti")
               .select(*POOL, "element").withColumn("direction", F.lit("in")))
    return (went_out.unionByName(went_in).join(dates, POOL, "left")
            .select(*POOL, "saved_date", "direction", "element"))


def form_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the form squad round by round.

    For each pool and round r from 8 to the pool's last round, candidates
    are scored on rounds r-7..r-1 and the optimal squad is chosen; its
    points in round r are then summed.  Each of a player's rounds counts for
    itself and the 7 after it, so one grouped pass gives both the trailing form
    and the points scored in r, and every (pool, round) selection runs as one
    group of a single grouped job that carries the round's points along.
    """
    t = Tables(spark, folder)
    cur = history.saved_current(t.match_history, features.POINTS)
    before = F.col("target") > F.col("round")
    per = (features.rounds_ahead(cur, FORM_ROUNDS).where(F.col("target") > FORM_ROUNDS)
           .groupBy("element", *POOL, "target")
           .agg((F.sum(F.when(before, F.col("points"))) / F.sum(F.when(before, F.col("matches"))))
                .alias(FORM_METRIC),
                F.sum(F.when(~before, F.col("points"))).alias("_round_points"))
           .where(F.col(FORM_METRIC).isNotNull())
           .join(history.pool_max_round(cur), POOL).where(F.col("target") <= F.col("_max_round")))
    cands = stars.attach_player_dims(per, t.players, t.teams, t.positions).select(
        "element", *POOL, "target", "now_cost", "player_position", "team_name", FORM_METRIC,
        "_round_points")
    chosen = selection.select_optimal(cands, FORM_METRIC, group_cols=[*POOL, "target"])
    return (chosen.groupBy(*POOL, F.col("target").cast("int").alias("round"))
            .agg(F.sum(FORM_METRIC).alias("predicted_total"),
                 F.coalesce(F.sum("_round_points"), F.lit(0)).cast("bigint")
                 .alias("squad_points")))


def season_form_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and round, trailing mean points over the previous 7 rounds."""
    return features.season_form_table(Tables(spark, folder).match_history, FORM_ROUNDS)


def pool_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per pool: clubs, players by position and current history rows."""
    t = Tables(spark, folder)
    clubs = t.teams.groupBy(*POOL).agg(F.count(F.lit(1)).alias("clubs"))
    pos = t.positions.select(F.col("id").alias("element_type"), "singular_name_short")
    players = (t.players.join(pos, "element_type", "left").groupBy(*POOL)
               .agg(F.count(F.lit(1)).alias("players"),
                    *[F.count(F.when(F.col("singular_name_short") == p, 1)).alias(p.lower())
                      for p in ("GKP", "DEF", "MID", "FWD", "MNG")]))
    # Current rows are one per (element, fixture): a distinct count over two
    # narrow columns, combined map-side, instead of deduplicating whole rows.
    hist = (t.match_history.groupBy(*POOL)
            .agg(F.count_distinct("element", "fixture").alias("history_rows")))
    out = clubs.join(players, POOL, "left").join(hist, POOL, "left")
    counts = ["clubs", "players", "gkp", "def", "mid", "fwd", "mng", "history_rows"]
    return out.select(*POOL, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in counts])


# -- reference SQL (DuckDB, tables as views by name) --------------------------

RECENT_HISTORY_SQL = f"""WITH {CURRENT_HISTORY}, {recent_sql(7)}
SELECT element, fixture, league_id, season, round, total_points, minutes FROM recent"""

WINDOW_START_DATE_SQL = f"""WITH {CURRENT_HISTORY}, {recent_sql(5)}
SELECT league_id, season, min(CAST(substr(kickoff_time, 1, 10) AS DATE)) AS min_date
FROM recent GROUP BY ALL"""

POINTS_PER_GAME_SQL = f"""WITH {CURRENT_HISTORY}, {recent_sql(7)}
SELECT element, league_id, season, count(*) AS matches, avg(total_points) AS mean_ppg
FROM recent GROUP BY ALL"""

ATTACH_FORM_SQL = f"""WITH {CURRENT_HISTORY}, {recent_sql(7)}
SELECT element, fixture, round, total_points,
       avg(total_points) OVER (PARTITION BY element) AS mean_ppg_7
FROM recent"""

FORM_STAR_SQL = f"""WITH {CURRENT_HISTORY}
SELECT h.element, h.fixture, p.league_id, p.season, h.round, h.total_points, p.web_name,
       p.now_cost, p.chance_of_playing_next_round, t.name AS team_name,
       pos.singular_name_short AS player_position, pos.squad_select
FROM current_history h
JOIN players p ON p.id = h.element
JOIN teams t ON t.league_id = p.league_id AND t.season = p.season AND t.code = p.team_code
JOIN positions pos ON pos.id = p.element_type"""

_FORM_CANDIDATES = f"""{CURRENT_HISTORY}, {recent_sql(7)},
form AS (SELECT element, avg(total_points) AS mean_ppg_7 FROM recent GROUP BY element),
cands AS (
  SELECT f.element, p.league_id, p.season, p.web_name, p.now_cost,
         pos.singular_name_short AS player_position, t.name AS team_name,
         p.chance_of_playing_next_round, f.mean_ppg_7
  FROM form f
  JOIN players p ON p.id = f.element
  JOIN teams t ON t.league_id = p.league_id AND t.season = p.season AND t.code = p.team_code
  JOIN positions pos ON pos.id = p.element_type
)"""

DISTINCT_CANDIDATES_SQL = f"""WITH {_FORM_CANDIDATES},
clubs AS (SELECT league_id, season, count(DISTINCT team_name) AS distinct_teams
          FROM cands GROUP BY ALL)
SELECT c.*, CAST(k.distinct_teams AS BIGINT) AS distinct_teams
FROM cands c JOIN clubs k USING (league_id, season)"""

TOP_BY_QUOTA_SQUAD_SQL = f"""WITH {_FORM_CANDIDATES},
quotas AS (SELECT * FROM (VALUES ('GKP', 2), ('DEF', 5), ('MID', 5), ('FWD', 3)) q(pos, quota)),
ranked AS (
  SELECT c.*, q.quota, row_number() OVER (PARTITION BY league_id, season, player_position
                                          ORDER BY mean_ppg_7 DESC, element) AS rank
  FROM cands c JOIN quotas q ON q.pos = c.player_position WHERE c.mean_ppg_7 IS NOT NULL
),
top AS (SELECT * FROM ranked WHERE rank <= quota),
filled AS (
  SELECT league_id, season FROM (
    SELECT league_id, season, player_position, count(*) AS n, max(quota) AS quota
    FROM top GROUP BY ALL) WHERE n = quota
  GROUP BY ALL HAVING count(*) = 4
)
SELECT league_id, season, player_position, CAST(rank AS INTEGER) AS rank, element, now_cost,
       mean_ppg_7
FROM top WHERE (league_id, season) IN (SELECT (league_id, season) FROM filled)"""

POOL_SUMMARY_SQL = f"""WITH {CURRENT_HISTORY},
clubs AS (SELECT league_id, season, count(*) AS clubs FROM teams GROUP BY ALL),
pl AS (
  SELECT p.league_id, p.season, count(*) AS players,
         count(*) FILTER (WHERE pos.singular_name_short = 'GKP') AS gkp,
         count(*) FILTER (WHERE pos.singular_name_short = 'DEF') AS def,
         count(*) FILTER (WHERE pos.singular_name_short = 'MID') AS mid,
         count(*) FILTER (WHERE pos.singular_name_short = 'FWD') AS fwd,
         count(*) FILTER (WHERE pos.singular_name_short = 'MNG') AS mng
  FROM players p LEFT JOIN positions pos ON pos.id = p.element_type GROUP BY ALL
),
hist AS (SELECT league_id, season, count(*) AS history_rows FROM current_history GROUP BY ALL)
SELECT c.league_id, c.season, CAST(c.clubs AS BIGINT) AS clubs,
       CAST(coalesce(pl.players, 0) AS BIGINT) AS players,
       CAST(coalesce(pl.gkp, 0) AS BIGINT) AS gkp, CAST(coalesce(pl.def, 0) AS BIGINT) AS def,
       CAST(coalesce(pl.mid, 0) AS BIGINT) AS mid, CAST(coalesce(pl.fwd, 0) AS BIGINT) AS fwd,
       CAST(coalesce(pl.mng, 0) AS BIGINT) AS mng,
       CAST(coalesce(h.history_rows, 0) AS BIGINT) AS history_rows
FROM clubs c LEFT JOIN pl USING (league_id, season) LEFT JOIN hist h USING (league_id, season)"""

SEASON_FORM_TABLE_SQL = f"""WITH {CURRENT_HISTORY},
rounds AS (SELECT DISTINCT league_id, season, round FROM current_history)
SELECT h.element, r.league_id, r.season, r.round, CAST(count(*) AS BIGINT) AS matches,
       avg(h.total_points) AS form
FROM rounds r JOIN current_history h
  ON h.league_id = r.league_id AND h.season = r.season AND h.round BETWEEN r.round - 6 AND r.round
GROUP BY ALL"""

GREEDY_SQUAD_SQL = f"""WITH RECURSIVE {_FORM_CANDIDATES},
quotas AS (SELECT * FROM (VALUES ('GKP', 2), ('DEF', 5), ('MID', 5), ('FWD', 3)) q(pos, quota)),
ranked AS (
  SELECT c.*, coalesce(q.quota, 0) AS quota,
         row_number() OVER (PARTITION BY c.league_id, c.season
                            ORDER BY c.mean_ppg_7 DESC, c.element) AS rn
  FROM cands c LEFT JOIN quotas q ON q.pos = c.player_position
  WHERE c.mean_ppg_7 IS NOT NULL
),
scan AS (
  SELECT DISTINCT league_id, season, CAST(0 AS BIGINT) AS rn,
         CAST([] AS VARCHAR[]) AS pos_taken, CAST([] AS VARCHAR[]) AS club_taken,
         CAST([] AS BIGINT[]) AS picked
  FROM ranked
  UNION ALL
  SELECT s.league_id, s.season, r.rn,
         CASE WHEN take THEN list_append(s.pos_taken, r.player_position) ELSE s.pos_taken END,
         CASE WHEN take THEN list_append(s.club_taken, r.team_name) ELSE s.club_taken END,
         CASE WHEN take THEN list_append(s.picked, r.element) ELSE s.picked END
  FROM scan s
  JOIN ranked r ON r.league_id = s.league_id AND r.season = s.season AND r.rn = s.rn + 1,
  LATERAL (SELECT len(list_filter(s.pos_taken, lambda x: x = r.player_position)) < r.quota
                  AND len(list_filter(s.club_taken, lambda x: x = r.team_name)) < 3 AS take)
  WHERE len(s.picked) < 15
),
final AS (
  SELECT league_id, season, picked FROM scan
  QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY rn DESC) = 1
),
picks AS (
  SELECT league_id, season, CAST(generate_subscripts(picked, 1) AS INTEGER) AS pick,
         unnest(picked) AS element
  FROM final WHERE len(picked) = 15
)
SELECT p.league_id, p.season, p.pick, p.element, c.player_position, c.team_name, c.now_cost,
       c.mean_ppg_7
FROM picks p JOIN cands c USING (league_id, season, element)"""
