"""Transfers: the cheapest way from a held squad to a nearly optimal one, and a
squad followed through the season with one transfer a round."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.features import POINTS, rounds_ahead
from pitchside.operators.history import pool_max_round, saved_current
from pitchside.operators.selection import (METRIC_SCALE, POSITION_ORDER, SquadRules,
                                           dominance_prune, fold_clubs, out_of_reach, price_floors,
                                           prune_candidates, relaxed_losses, solve_squad,
                                           spread_groups, squad_uses, trace_squad)
from pitchside.operators.stars import attach_player_dims
from pitchside.session import save_table, ship_package

#: Means of up to 14 matches are whole multiples of 1 / EXACT_SCALE, so their sums
#: can be compared without rounding.
EXACT_SCALE = 360_360
FIRST_ROUND = 8


@dataclass(frozen=True)
class TransferTerms:
    """Free transfers, and how far below the best total a squad may lie."""
    free: int = 1
    tolerance: float = 5.0


def fewest_transfers(costs: np.ndarray, values: np.ndarray, pos_idx: np.ndarray,
                     team_idx: np.ndarray, held: np.ndarray, quotas: list[int], budget: int,
                     cap: int, free: int, tolerance: int) -> tuple[int, list[int]] | None:
    """(best total of any squad, players of the chosen squad), or None without a squad.

    Among squads within ``tolerance`` of the best total: the fewest transfers beyond
    ``free``, then the highest total, then the fewest transfers.  A transfer is a
    player not ``held``.  Transfers are one more count of the exact search.  It is made
    for ever more of them, over the players that can be in such a squad, and only where
    a near enough squad is possible.
    """
    best = solve_squad(costs, values, pos_idx, team_idx, quotas, budget, cap)
    if best is None:
        return None
    optimum, size = int(values[best].sum()), sum(quotas)
    uses, rooms = squad_uses(costs, team_idx, budget, cap)
    uses = np.column_stack([uses, ~held])
    for most in range(min(free, size), size + 1):
        known, bound, losses = relaxed_losses(values, pos_idx, quotas, uses, np.append(rooms, most))
        core = np.flatnonzero(losses <= bound - max(optimum - tolerance, known))
        priced = price_floors(costs[core], pos_idx[core], quotas, budget)
        if priced is None:
            continue
        counted = np.column_stack([np.eye(len(quotas), dtype=np.int64)[pos_idx], ~held])[core]
        table, saved = fold_clubs(priced[0], values[core], counted, team_idx[core], [*quotas, most],
                                  priced[1], cap)
        full = table[tuple(quotas)]  # by transfers and money
        totals = full.max(axis=1)
        transfers = int(np.argmax(totals))
        if totals[transfers] >= optimum - tolerance and totals[transfers] > out_of_reach(table.dtype) // 2:
            state = (*quotas, transfers, int(np.argmax(full[transfers])))
            found = trace_squad(saved, state, int(totals[transfers]),
                                np.column_stack([counted, priced[0]]).tolist(), values[core].tolist(), cap)
            return optimum, core[found].tolist()
    raise AssertionError("the best squad itself needs no more transfers than it has players")


def plan_transfers(candidates: DataFrame, old: DataFrame, metric: str,
                   rules: SquadRules = SquadRules(), terms: TransferTerms = TransferTerms(),
                   groups: tuple[str, ...] = ("league_id", "season")) -> DataFrame:
    """Per group with an old squad and a valid one: the transfers to make.

    ``candidates`` has element, player_position, team_name, now_cost and ``metric``;
    ``old`` the distinct elements held per group, at most a squad.  Held players that
    are no candidates must leave.  Returns the groups, optimal_total, plan_total,
    transfers, paid_transfers, players_out and players_in (ascending).
    """
    ship_package(candidates.sparkSession)
    squads = old.groupBy(*groups).agg(F.sort_array(F.collect_set("element")).alias("old"))
    held = old.select(*groups, "element").distinct().withColumn("_held", F.lit(True))
    rows = (candidates.select(
        *groups, F.col("element").alias("_id"), F.col("player_position").alias("_pos"),
        F.col("team_name").alias("_team"), F.col("now_cost").cast("long").alias("_cost"),
        F.round(F.col(metric) * EXACT_SCALE).cast("long").alias("_mq"))
        .withColumns(rules.columns())
        .join(held.withColumnRenamed("element", "_id"), [*groups, "_id"], "left")
        .withColumn("_held", F.coalesce("_held", F.lit(False)))
        .join(squads.select(*groups), list(groups), "left_semi"))
    # Held players cost no transfer, so newcomers never stand in for them.
    kept = prune_candidates(rows, [*groups, "_held"], max(
        [min(q, rules.team_cap) for q in rules.quotas.values()] + [0]))
    quotas = [int(rules.quotas.get(p, 0)) for p in POSITION_ORDER]
    tolerance = int(round(terms.tolerance * EXACT_SCALE))

    def choose(pool: pd.DataFrame) -> pd.DataFrame:
        pos_idx = pool["_pos"].map({p: i for i, p in enumerate(POSITION_ORDER)}).to_numpy(np.int64)
        team_idx, costs = pd.factorize(pool["_team"])[0], pool["_cost"].to_numpy(np.int64)
        values, own = pool["_mq"].to_numpy(np.int64), pool["_held"].to_numpy(bool)
        keep = own | dominance_prune(pos_idx, team_idx, costs, values,
                                     pd.factorize(pool["_id"], sort=True)[0], quotas, rules.team_cap)
        found = fewest_transfers(costs[keep], values[keep], pos_idx[keep], team_idx[keep], own[keep],
                                 quotas, rules.budget, rules.team_cap, terms.free, tolerance)
        if found is None:
            return pd.DataFrame(columns=[*groups, "optimum", "total", "squad"])
        optimum, chosen = found
        return pd.DataFrame([(*pool[list(groups)].iloc[0], optimum, int(values[keep][chosen].sum()),
                              pool["_id"].to_numpy()[keep][chosen].tolist())],
                            columns=[*groups, "optimum", "total", "squad"])

    keys = ", ".join(f"{g} {candidates.schema[g].dataType.simpleString()}" for g in groups)
    plans = spread_groups(kept, list(groups)).groupBy(*groups).applyInPandas(
        choose, f"{keys}, optimum long, total long, squad array<long>")
    transfers = F.size("players_in")
    return (plans.join(squads, list(groups))
            .withColumns({"players_out": F.sort_array(F.array_except("old", "squad")),
                          "players_in": F.sort_array(F.array_except("squad", "old"))})
            .select(*groups, (F.col("optimum") / EXACT_SCALE).alias("optimal_total"),
                    (F.col("total") / EXACT_SCALE).alias("plan_total"),
                    transfers.alias("transfers"),
                    F.greatest(transfers - terms.free, F.lit(0)).alias("paid_transfers"),
                    "players_out", "players_in"))


def seasons_by_player(history: DataFrame, snapshots: DataFrame, players: DataFrame, teams: DataFrame,
                      positions: DataFrame, rounds: int = 7) -> DataFrame:
    """One row per player with a known club and position and, in ``season_rounds``, every
    round from the eighth to the pool's last: ``form`` (mean points of the ``rounds``
    before it, in millionths), ``price`` (the latest saved up to it) and ``points``."""
    current = saved_current(history, POINTS)
    before = F.col("target") > F.col("round")
    scores = (rounds_ahead(current, rounds).groupBy("element", "target")
              .agg(F.round(METRIC_SCALE * F.sum(F.when(before, F.col("points")))
                           / F.sum(F.when(before, F.col("matches")))).cast("long").alias("form"),
                   F.sum(F.when(~before, F.col("points"))).alias("points"))
              .groupBy("element").agg(F.map_from_entries(F.collect_list(
                  F.struct("target", F.struct("form", "points")))).alias("scores")))
    prices = snapshots.groupBy("element").agg(
        F.sort_array(F.collect_set(F.struct("round", "now_cost"))).alias("prices"))
    last = pool_max_round(current).where(F.col("_max_round") >= FIRST_ROUND)
    known = attach_player_dims(scores.join(prices, "element"), players, teams, positions)

    def season_round(r: Column) -> Column:
        score = F.try_element_at("scores", r)
        price = F.try_element_at(F.filter("prices", lambda p: p["round"] <= r), F.lit(-1))
        return F.struct(r.alias("round"), score["form"].alias("form"),
                        price["now_cost"].cast("long").alias("price"), score["points"].alias("points"))

    return known.join(last, ["league_id", "season"]).select(
        "league_id", "season", "element", "player_position", "team_name",
        F.transform(F.sequence(F.lit(FIRST_ROUND), "_max_round"), season_round).alias("season_rounds"))


def buyable_players(seasons: DataFrame, cap: int) -> DataFrame:
    """The players that can be bought in some round.

    Of one club, position and price at most ``cap`` are held, so only the best
    ``cap`` + 1 by form can be the next to buy.  That bounds a pool, however many
    players it has.
    """
    cell = Window.partitionBy("league_id", "season", "round", "player_position", "team_name",
                              "price").orderBy(F.desc("form"), "element")
    best = (seasons.select("league_id", "season", "element", "player_position", "team_name",
                           F.inline("season_rounds"))
            .where("form IS NOT NULL AND price IS NOT NULL")
            .withColumn("_rn", F.row_number().over(cell)).where(F.col("_rn") <= cap + 1))
    return seasons.join(best.select("element").distinct(), "element", "left_semi")


def best_swap(form: np.ndarray, price: np.ndarray, pos_idx: np.ndarray, team_idx: np.ndarray,
              ids: np.ndarray, held: list[int], bank: int, cap: int) -> tuple[int, int] | None:
    """(player in, player out) of one position that gains most form within the bank and the
    club cap; ties go to the smallest incoming, then outgoing id.  None without a gain.

    Form and price are NaN where unknown: such players cannot be bought, and a held one
    counts 0.
    """
    out = np.array(held)
    can_buy = ~np.isnan(form) & ~np.isnan(price)
    can_buy[out] = False
    taken = np.bincount(team_idx[out], minlength=team_idx.max() + 1)
    new = np.flatnonzero(can_buy)[:, None]
    fits = ((pos_idx[new] == pos_idx[out]) & (price[new] <= price[out] + bank)
            & (taken[team_idx[new]] - (team_idx[new] == team_idx[out]) < cap))
    gain = np.where(fits, form[new] - np.nan_to_num(form[out]), 0)
    if not gain.size or gain.max() <= 0:
        return None
    rows, columns = np.nonzero(gain == gain.max())
    return min(((int(new[i, 0]), int(out[j])) for i, j in zip(rows, columns)),
               key=lambda swap: (ids[swap[0]], ids[swap[1]]))


def replay_seasons(history: DataFrame, snapshots: DataFrame, players: DataFrame, teams: DataFrame,
                   positions: DataFrame, rules: SquadRules = SquadRules()) -> DataFrame:
    """Follow one squad per pool from the eighth round to the last.

    It starts as the best squad by form at the prices of the time (ties: the lowest
    cost, then the ids that come first).  Before every later round the one swap that
    gains most form is made.  Returns a row per pool and round: player_out and
    player_in (NULL without a swap), bank, points of the squad in the round and
    points_so_far.  A pool without a valid first squad gives no rows.
    """
    ship_package(history.sparkSession)
    seasons = save_table(seasons_by_player(history, snapshots, players, teams, positions), "seasons")
    quotas = [int(rules.quotas.get(p, 0)) for p in POSITION_ORDER]
    columns = ["league_id", "season", "round", "player_out", "player_in", "bank", "points", "points_so_far"]

    def replay(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool[pool["player_position"].isin(POSITION_ORDER)]
        ids = pool["element"].to_numpy(np.int64)
        pos_idx = pool["player_position"].map(POSITION_ORDER.index).to_numpy(np.int64)
        team_idx = pd.factorize(pool["team_name"])[0]
        form, price, points = (np.array([[r[k] for r in season] for season in pool["season_rounds"]],
                                        float) for k in ("form", "price", "points"))
        start = np.flatnonzero(~np.isnan(form[:, 0]) & ~np.isnan(price[:, 0]))
        costs, values = price[start, 0].astype(np.int64), form[start, 0].astype(np.int64)
        start = start[dominance_prune(pos_idx[start], team_idx[start], costs, values, ids[start],
                                      quotas, rules.team_cap)]
        chosen = solve_squad(price[start, 0].astype(np.int64), form[start, 0].astype(np.int64),
                             pos_idx[start], team_idx[start], quotas, rules.budget, rules.team_cap,
                             ids[start]) if len(start) else None
        if chosen is None:
            return pd.DataFrame(columns=columns)
        held = start[chosen].tolist()
        bank, total, rows = rules.budget - int(price[held, 0].sum()), 0, []
        for k in range(form.shape[1]):
            swap = k and best_swap(form[:, k], price[:, k], pos_idx, team_idx, ids, held, bank, rules.team_cap)
            if swap:
                new, old = swap
                held[held.index(old)] = new
                bank += int(price[old, k] - price[new, k])
            scored = int(np.nansum(points[held, k]))
            total += scored
            rows.append((pool["league_id"].iloc[0], pool["season"].iloc[0], FIRST_ROUND + k,
                         ids[old] if swap else None, ids[new] if swap else None, bank, scored, total))
        return pd.DataFrame(rows, columns=columns).astype({"player_out": "Int64", "player_in": "Int64"})

    return spread_groups(buyable_players(seasons, rules.team_cap), ["league_id", "season"]).groupBy(
        "league_id", "season").applyInPandas(
        replay, "league_id long, season string, round int, player_out long, player_in long, "
                "bank int, points long, points_so_far long")
