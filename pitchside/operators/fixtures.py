"""Fixture operators: cleaning, name mapping, time windows and the two
per-club fixture features (opponent difficulty and expected goals conceded).

Clubs are named differently by the fixture feed and by the club table; the
``team_aliases`` table maps feed names to canonical names per league.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.parsing import fixture_timestamp, naive_literal, parse_decimal
from pitchside.functions.scoring import linear_multiplier, step_multiplier

POOL = ("league_id", "season")
DEFAULT_AS_OF = "2026-01-15 00:00:00"
DEFAULT_HORIZON_DAYS = 30
DEFAULT_LOOKBACK_DAYS = 35


def _alias_table(aliases: DataFrame) -> DataFrame:
    return (aliases.select(F.col("league_id").alias("_alias_league"), F.col("alias").alias("_alias"),
                           F.col("name").alias("_canonical"))
            .dropDuplicates(["_alias_league", "_alias"]))


def remap_column(df: DataFrame, aliases: DataFrame, col: str, out: str | None = None,
                 flag: str | None = None) -> DataFrame:
    """Map ``col`` through the league's aliases (exact, case-sensitive);
    unmatched names pass through.  Optionally add a boolean ``flag``.

    The alias table is one row per (league, alias), so the left join keeps
    the row count; it is small and planned as a broadcast when its size
    allows."""
    out = out or col
    a = _alias_table(aliases)
    joined = df.join(a, (F.col("league_id") == F.col("_alias_league"))
                     & (F.col(col) == F.col("_alias")), "left")
    if flag:
        joined = joined.withColumn(flag, F.col("_canonical").isNotNull())
    return (joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col(col)))
            .drop("_alias_league", "_alias", "_canonical"))


def feed_names(fixtures: DataFrame) -> DataFrame:
    """Distinct (league_id, feed_name) over both sides, trimmed."""
    return (fixtures.select("league_id", F.explode(F.array(F.trim("home_team"),
                                                           F.trim("away_team"))).alias("feed_name"))
            .distinct())


def remap_names(fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per distinct (league, feed name): the canonical club name and whether
    an alias applied."""
    return (remap_column(feed_names(fixtures), aliases, "feed_name", out="canonical", flag="mapped")
            .select("league_id", "feed_name", "canonical", "mapped"))


def dedupe_fixtures(fixtures: DataFrame) -> DataFrame:
    """Repeated deliveries of a fixture are identical copies: one row per id."""
    return fixtures.dropDuplicates(["id"])


def typed_fixtures(fixtures: DataFrame) -> DataFrame:
    """Typed, deduplicated fixtures with the feed's club names, trimmed."""
    return dedupe_fixtures(fixtures).select(
        "id", "league_id", "season",
        F.trim("home_team").alias("home_team"), F.trim("away_team").alias("away_team"),
        F.col("home_goals").try_cast("int").alias("home_goals"),
        F.col("away_goals").try_cast("int").alias("away_goals"),
        parse_decimal("xg_home").alias("xg_home"), parse_decimal("xg_away").alias("xg_away"),
        fixture_timestamp("datetime").alias("kickoff"), "is_result")


def fixtures_clean(fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed, deduplicated fixtures with canonical club names."""
    f = remap_column(typed_fixtures(fixtures), aliases, "home_team", flag="home_mapped")
    f = remap_column(f, aliases, "away_team", flag="away_mapped")
    return f.select("id", "league_id", "season", "home_team", "away_team", "home_goals",
                    "away_goals", "xg_home", "xg_away", "kickoff", "is_result",
                    "home_mapped", "away_mapped")


def _as_of(as_of: str | dt.datetime) -> Column:
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return naive_literal(as_of)


def typed_times(fixtures: DataFrame) -> DataFrame:
    return dedupe_fixtures(fixtures).withColumn("kickoff", fixture_timestamp("datetime"))


def upcoming_fixtures(fixtures: DataFrame, as_of: str = DEFAULT_AS_OF,
                      horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Fixtures with as_of <= kickoff < as_of + horizon (half open).
    Names trimmed, not alias-mapped."""
    start = _as_of(as_of)
    end = start + F.make_dt_interval(F.lit(horizon_days))
    return (typed_times(fixtures)
            .where((F.col("kickoff") >= start) & (F.col("kickoff") < end))
            .select("id", "league_id", "season", F.trim("home_team").alias("home_team"),
                    F.trim("away_team").alias("away_team"), "kickoff"))


def played_fixtures(fixtures: DataFrame, as_of: str = DEFAULT_AS_OF,
                    min_date: str | dt.date | DataFrame | None = None,
                    lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Fixtures with kickoff <= as_of and date(kickoff) >= min_date.

    ``min_date`` is a date, a per-pool table (league_id, season, min_date,
    plus any extra key columns, which are carried to the output), or None
    for date(as_of) - lookback_days.  A fixture exactly at as_of is
    both played and upcoming.
    """
    end = _as_of(as_of)
    f = typed_times(fixtures).where(F.col("kickoff") <= end)
    extra: list[str] = []
    if isinstance(min_date, DataFrame):
        extra = [c for c in min_date.columns if c not in (*POOL, "min_date")]
        f = f.join(min_date.withColumnRenamed("min_date", "_min_date"), list(POOL), "inner")
        lower = F.col("_min_date")
    elif min_date is None:
        lower = F.date_sub(F.to_date(end), lookback_days)
    else:
        lower = F.lit(str(min_date)).cast("date")
    return (f.where(F.to_date("kickoff") >= lower)
            .select("id", "league_id", "season", *extra, F.trim("home_team").alias("home_team"),
                    F.trim("away_team").alias("away_team"),
                    parse_decimal("xg_home").alias("xg_home"),
                    parse_decimal("xg_away").alias("xg_away"), "kickoff"))


def _strength_by_name(teams: DataFrame, prefix: str) -> DataFrame:
    return (teams.groupBy("league_id", "season", F.col("name").alias(f"{prefix}_team"))
            .agg(F.max("strength").alias(f"{prefix}_strength")))


def fixture_strengths(upcoming: DataFrame, teams: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each upcoming fixture with both sides' club strength, looked up by the
    exact feed name (so an aliased name gets NULL)."""
    return (upcoming
            .join(_strength_by_name(teams, "home"), ["league_id", "season", "home_team"], "left")
            .join(_strength_by_name(teams, "away"), ["league_id", "season", "away_team"], "left")
            .select("id", "league_id", "season", *by, "home_team", "away_team",
                    "home_strength", "away_strength"))


def _sides(df: DataFrame, fields: dict[str, tuple[str, str]], by: tuple[str, ...] = ()) -> DataFrame:
    """One row per fixture side: ``fields`` maps output name to
    (home-side source, away-side source).  One pass over the input."""
    def side(name: str, i: int) -> Column:
        return F.struct(F.lit(name).alias("side"),
                        *[F.col(src[i]).alias(out) for out, src in fields.items()])
    return df.select(*POOL, *by, F.inline(F.array(side("home", 0), side("away", 1))))


def fixture_difficulty(strengths: DataFrame, aliases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per club: summed opponent strength over upcoming fixtures divided by
    distinct opponents at home plus distinct opponents away.

    Strengths were looked up before alias mapping, so an aliased opponent
    adds 0 yet counts in the divisor.  ``by`` adds grouping keys.  Clubs are grouped by canonical name, so
    one that the feed names in two ways has one row.
    """
    sides = _sides(strengths, {"team": ("home_team", "away_team"),
                               "opponent": ("away_team", "home_team"),
                               "opp_strength": ("away_strength", "home_strength")}, by)
    agg = (remap_column(sides, aliases, "team").groupBy(*POOL, *by, "team")
           .agg(F.coalesce(F.sum("opp_strength"), F.lit(0)).cast("bigint").alias("strength_sum"),
                (F.count_distinct(F.when(F.col("side") == "home", F.col("opponent")))
                 + F.count_distinct(F.when(F.col("side") == "away", F.col("opponent"))))
                .cast("bigint").alias("opponents")))
    agg = agg.withColumn("mean_strength",
                         F.try_divide(F.col("strength_sum").cast("double"), F.col("opponents")))
    return agg.select(*POOL, *by, "team", "strength_sum", "opponents", "mean_strength")


def team_xg_conceded(played: DataFrame, aliases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per club: n_h distinct away opponents and m_h mean away xG at home,
    the same for away matches, and
    team_xgc_per_game = (n_h*m_h + n_a*m_a) / (n_h + n_a).
    A club needs both a home and an away played fixture.  ``by`` adds
    grouping keys (such as a scoring preset) carried by ``played``."""
    sides = _sides(played, {"team": ("home_team", "away_team"),
                            "opponent": ("away_team", "home_team"),
                            "xg_against": ("xg_away", "xg_home")}, by)
    home = F.col("side") == "home"
    away = F.col("side") == "away"
    agg = (remap_column(sides, aliases, "team").groupBy(*POOL, *by, "team")
           .agg(F.count_distinct(F.when(home, F.col("opponent"))).alias("n_home"),
                F.avg(F.when(home, F.col("xg_against"))).alias("m_home"),
                F.count_distinct(F.when(away, F.col("opponent"))).alias("n_away"),
                F.avg(F.when(away, F.col("xg_against"))).alias("m_away"),
                F.max(home.cast("int")).alias("_has_home"),
                F.max(away.cast("int")).alias("_has_away"))
           .where((F.col("_has_home") == 1) & (F.col("_has_away") == 1)))
    xgc = F.try_divide(F.col("n_home") * F.col("m_home") + F.col("n_away") * F.col("m_away"),
                       (F.col("n_home") + F.col("n_away")).cast("double"))
    agg = agg.withColumn("team_xgc_per_game", xgc)
    return agg.select(*POOL, *by, "team", F.col("n_home").cast("bigint").alias("n_home"),
                      F.col("n_away").cast("bigint").alias("n_away"), "team_xgc_per_game")


def team_features(difficulty: DataFrame, xgc: DataFrame) -> DataFrame:
    """Both fixture features per club; a club missing either is dropped."""
    return (difficulty.select(*POOL, "team", "mean_strength")
            .join(xgc.select(*POOL, "team", "team_xgc_per_game"), [*POOL, "team"], "inner"))


def fixture_multipliers(difficulty: DataFrame) -> DataFrame:
    """Per club: the step and linear multipliers of its mean opponent strength."""
    return difficulty.select(*POOL, "team", "mean_strength",
                             step_multiplier("mean_strength").alias("step"),
                             linear_multiplier("mean_strength").alias("linear"))


def clubs_by_name(sides: DataFrame, seen: DataFrame, teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """(league_id, season, name, club) of the feed names that stand for a known club.

    ``sides`` has id, pool, side ("home" or "away") and the feed's ``name``; ``seen``
    has pool, fixture, side and ``club``, from matches played.  A name's club is the one
    seen on its side in most fixtures (ties: the smaller id).  A name never seen so is
    looked up by its alias, if one club alone has that name.
    """
    known = teams.select(*POOL, F.col("id").alias("club"), F.col("name").alias("club_name")).distinct()
    counted = (sides.join(seen.withColumnRenamed("fixture", "id"), [*POOL, "id", "side"])
               .join(known.select(*POOL, "club").distinct(), [*POOL, "club"], "left_semi")
               .groupBy(*POOL, "name", "club").agg(F.count_distinct("id").alias("fixtures"))
               .groupBy(*POOL, "name").agg(F.max_by("club", F.struct("fixtures", -F.col("club"))).alias("club")))
    names = sides.select(*POOL, "name").distinct().join(counted, [*POOL, "name"], "left_anti")
    named = (remap_column(names, aliases, "name", out="club_name").join(known, [*POOL, "club_name"])
             .groupBy(*POOL, "name").agg(F.min("club").alias("club"), F.count_distinct("club").alias("clubs"))
             .where("clubs = 1").drop("clubs"))
    return counted.unionByName(named)
