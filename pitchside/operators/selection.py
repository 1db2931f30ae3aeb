"""Squad selection under a budget, exact position quotas and a club cap.

Exact selection (``select_optimal``) is a knapsack with two crossing sets of
count constraints.  Spark does the work that grows with the input:

1. *Filter*: rows with a NULL metric, cost, club or position, a position
   whose quota is 0, or a cost above the budget can never be picked.
2. *Per club and price*: candidate ``d`` dominates ``c`` when they share a
   position, ``d`` costs no more and ``d`` ranks first (metric descending,
   then cost, then id).  At one exact price only the best
   ``min(quota, cap)`` of a club can be needed, so a window keeps those.
   What remains per group is bounded by clubs x prices x cap, whatever the
   number of players or matches.

Each group (a pool, or a pool and scenario) then goes to ``applyInPandas``,
which first drops rows by two more dominance rules (``dominance_prune``),
then runs an exact dynamic program over (position counts x money spent
above each position's cheapest price), club by club so the cap holds, and
reconstructs one optimal squad.
Metrics are quantised to integers (millionths) so sums and ties are exact.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pitchside.session import ship_package

POSITION_ORDER = ("GKP", "DEF", "MID", "FWD", "MNG")
DEFAULT_QUOTAS = {"GKP": 2, "DEF": 5, "MID": 5, "FWD": 3, "MNG": 0}
DEFAULT_BUDGET = 1000
DEFAULT_TEAM_CAP = 3
METRIC_SCALE = 1_000_000
#: Steps towards tight bounds, and with how many players per place the exact search begins.
RELAXATION_STEPS = 60
FIRST_PLAYERS = 2

QUOTA_COLS = tuple(f"_q_{p.lower()}" for p in POSITION_ORDER)


@dataclass(frozen=True)
class SquadRules:
    """Fixed selection settings (defaults: 2/5/5/3/0, budget 1000, cap 3)."""
    quotas: dict = field(default_factory=lambda: dict(DEFAULT_QUOTAS))
    budget: int = DEFAULT_BUDGET
    team_cap: int = DEFAULT_TEAM_CAP

    def columns(self) -> dict[str, Column]:
        cols = {qc: F.lit(int(self.quotas.get(p, 0))) for p, qc in zip(POSITION_ORDER, QUOTA_COLS)}
        cols["_budget"] = F.lit(int(self.budget))
        cols["_cap"] = F.lit(int(self.team_cap))
        return cols


def scenario_settings(scenarios: DataFrame) -> DataFrame:
    """Scenario table to the internal settings columns (one row per scenario)."""
    return scenarios.select(
        "scenario", "metric",
        *[F.col(f"quota_{p.lower()}").cast("int").alias(qc)
          for p, qc in zip(POSITION_ORDER, QUOTA_COLS)],
        F.col("budget").cast("int").alias("_budget"), F.col("team_cap").cast("int").alias("_cap"))


def _quota_for(position: Column) -> Column:
    """The quota of the row's position; an unlisted position gets 0."""
    expr = F.lit(0)
    for p, qc in zip(POSITION_ORDER, QUOTA_COLS):
        expr = F.when(position == F.lit(p), F.col(qc)).otherwise(expr)
    return expr


def spread_groups(df: DataFrame, groups: list[str]) -> DataFrame:
    """Hash-partition by the group keys into ``spark.sql.shuffle.partitions``
    partitions.

    After pruning the rows are few but each group's search is CPU-bound;
    left to adaptive execution, the small shuffle would be coalesced into
    one partition and every group solved in turn by a single task.  An
    explicit partition count is kept as is, so the groups are searched in
    parallel, and the grouped function reuses this partitioning without
    another exchange.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *groups)


def prune_candidates(cands: DataFrame, group_cols: list[str],
                     max_keep: int | None = None) -> DataFrame:
    """Rows that can be needed in some optimal squad, by the rule Spark
    applies at scale (the dominance rules over what remains run per group,
    in ``dominance_prune``).

    ``cands`` carries ``_id, _pos, _team, _cost, _mq`` and the settings
    columns.  Rows with a NULL metric, cost, club or position, a position
    whose quota is 0, or a cost above the budget are dropped.  At one exact
    price only the best ``min(quota, cap)`` of a club can matter (any other
    is dominated by that many club-mates), which bounds a group by clubs x
    prices x cap whatever the number of players.  ``max_keep``, a literal
    upper bound of ``min(quota, cap)``, lets Spark apply that limit inside
    each task before the shuffle, so a club with very many players at one
    price does not make a skewed partition.
    """
    base = (cands
            .withColumn("_q", _quota_for(F.col("_pos")))
            .where(F.col("_mq").isNotNull() & F.col("_cost").isNotNull()
                   & F.col("_team").isNotNull() & F.col("_pos").isNotNull()
                   & (F.col("_q") > 0) & (F.col("_cost") <= F.col("_budget")))
            .withColumn("_k", F.least(F.col("_q"), F.col("_cap"))))
    w = Window.partitionBy(*group_cols, "_pos", "_team", "_cost").orderBy(
        F.col("_mq").desc(), F.col("_id").asc())
    ranked = base.withColumn("_rn", F.row_number().over(w))
    keep = F.col("_rn") <= F.col("_k")
    if max_keep is not None:
        keep = keep & (F.col("_rn") <= F.lit(int(max_keep)))
    return ranked.where(keep).drop("_rn", "_q", "_k")


def dominance_prune(pos_idx: np.ndarray, team_idx: np.ndarray, costs: np.ndarray,
                    values: np.ndarray, ids: np.ndarray, quotas: list[int],
                    cap: int) -> np.ndarray:
    """Boolean mask of the rows kept by the two dominance rules.

    Row ``d`` dominates row ``c`` when they share a position, ``d`` costs
    no more and ``d`` ranks first (metric descending, then cost, then id).

    * Within a club: if at least ``min(quota, cap)`` club-mates dominate
      ``c``, one of them is always free to replace it.
    * Across clubs: if ``c``'s dominators span ``quota + (S-1)//cap`` clubs
      (S = squad size), at most ``quota-1`` of those clubs have all their
      dominators already picked and at most ``(S-1)//cap`` clubs are full,
      so one dominator can replace ``c``.

    A replacement never lowers the total, so some optimal squad survives.
    Per position, a running minimum of cost per club along the rank order
    answers "club T has a dominator of c" in O(clubs * rows).
    """
    keep = np.zeros(len(costs), dtype=bool)
    size = sum(quotas)
    big = np.iinfo(np.int64).max
    for p, q in enumerate(quotas):
        rows = np.flatnonzero(pos_idx == p)
        if q == 0 or rows.size == 0:
            continue
        order = rows[np.lexsort((ids[rows], costs[rows], -values[rows]))]
        c_cost = costs[order]
        teams, t_of = np.unique(team_idx[order], return_inverse=True)
        per_team = np.full((teams.size, order.size), big, dtype=np.int64)
        per_team[t_of, np.arange(order.size)] = c_cost
        # before[t, i]: cheapest cost of club t among the rows ranked before i.
        before = np.minimum.accumulate(per_team, axis=1)
        before = np.concatenate([np.full((teams.size, 1), big, dtype=np.int64),
                                 before[:, :-1]], axis=1)
        clubs = (before <= c_cost[None, :]).sum(axis=0)
        ok = clubs < q + (size - 1) // cap
        k = min(q, cap)
        for t in range(teams.size):
            members = np.flatnonzero(t_of == t)
            if members.size <= k:
                continue
            mc = c_cost[members]
            # Members are in rank order: the dominators of member i are the
            # earlier members costing no more.
            earlier = np.tril(np.ones((members.size, members.size), dtype=bool), -1)
            dominated_by = (earlier & (mc[None, :] <= mc[:, None])).sum(axis=1)
            ok[members[dominated_by >= k]] = False
        keep[order[ok]] = True
    return keep


# ---------------------------------------------------------------------------
# Exact search on one group (runs inside applyInPandas).

def out_of_reach(dtype: np.dtype) -> int:
    """The total of a state that no players reach, far below every real one."""
    return -(2 ** 30) if dtype == np.int32 else np.iinfo(np.int64).min // 4


def fold_clubs(costs: np.ndarray, values: np.ndarray, counted: np.ndarray,
               team_idx: np.ndarray, limits: list[int], budget: int,
               cap: int) -> tuple[np.ndarray, list[tuple[list[int], np.ndarray]]]:
    """The highest total for every (count of each kind, money spent), and what
    ``trace_squad`` needs to find the players behind it.

    ``counted`` has a row per player and says, for each of the ``limits``, by how much
    the player counts towards it.  Clubs are folded in one at a time with a per-club
    count dimension, so the cap is exact.
    """
    shape = tuple(q + 1 for q in limits) + (budget + 1,)
    # 32-bit cells halve the memory traffic when no squad total can come
    # near the sentinel; otherwise 64-bit.
    span = int(np.abs(values).max(initial=0)) * max(sum(limits), 1)
    dtype = np.int32 if span < 2 ** 28 else np.int64
    neg = out_of_reach(np.dtype(dtype))
    table = np.full(shape, neg, dtype=dtype)
    table[(0,) * len(shape)] = 0
    saved: list[tuple[list[int], np.ndarray]] = []
    order = np.lexsort((-values, team_idx))
    fits = (counted <= np.asarray(limits)).all(axis=1) & (costs <= budget)
    for team in pd.unique(team_idx[order]):
        members = [int(i) for i in order if team_idx[i] == team and fits[i]]
        if not members:
            continue
        before = table
        layers = [before] + [np.full(shape, neg, dtype=dtype)
                             for _ in range(min(cap, len(members)))]
        for j in members:
            steps, v = [*counted[j].tolist(), int(costs[j])], int(values[j])
            src_t = tuple(slice(0, n - step) for n, step in zip(shape, steps))
            dst_t = tuple(slice(step, n) for n, step in zip(shape, steps))
            for c in range(len(layers) - 1, 0, -1):
                np.maximum(layers[c][dst_t], layers[c - 1][src_t] + v, out=layers[c][dst_t])
        table = np.maximum.reduce(layers)
        saved.append((members, before))
    return table, saved


def club_choices(members: list[int], before: np.ndarray, state: tuple[int, ...], target: int,
                 steps: list[list[int]], values: list[int],
                 cap: int) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Every (players of one club, state before them) that leads to ``target`` in ``state``."""
    for size in range(min(cap, len(members)) + 1):
        for combo in itertools.combinations(members, size):
            past = state
            for j in combo:
                past = tuple(map(operator.sub, past, steps[j]))
            if min(past) >= 0 and before[past] + sum(values[j] for j in combo) == target:
                yield combo, past


def trace_squad(saved: list[tuple[list[int], np.ndarray]], state: tuple[int, ...], target: int,
                steps: list[list[int]], values: list[int], cap: int) -> list[int]:
    """One choice of players that gives ``target`` in ``state``, found club by club from
    the last; ``steps`` has what each player adds to the state."""
    chosen: list[int] = []
    for members, before in reversed(saved):
        combo, state = next(club_choices(members, before, state, target, steps, values, cap))
        chosen.extend(combo)
        target = int(before[state])
    return chosen


def first_squad(saved: list[tuple[list[int], np.ndarray]], state: tuple[int, ...], target: int,
                steps: list[list[int]], values: list[int], cap: int, ids: np.ndarray) -> list[int]:
    """As ``trace_squad``, but of all such choices the one whose ascending list of ids
    comes first."""
    ranks = np.argsort(np.argsort(ids)).tolist()
    # Of two squads the one with the smallest id that the other lacks comes first: as
    # sums of powers of two, it is the larger one.
    weight = [1 << (len(ids) - rank) for rank in ranks]
    ahead = {state: 0}  # the best weight of the later clubs' players, by state
    targets = {state: target}
    for members, before in reversed(saved):
        found: dict[tuple[int, ...], int] = {}
        for now, later in ahead.items():
            for combo, past in club_choices(members, before, now, targets[now], steps, values, cap):
                found[past] = max(found.get(past, 0), later + sum(weight[j] for j in combo))
        ahead, targets = found, {past: int(before[past]) for past in found}
    best = max(ahead.values())
    return [j for j, w in enumerate(weight) if best & w]


def price_floors(costs: np.ndarray, pos_idx: np.ndarray, quotas: list[int],
                 budget: int) -> tuple[np.ndarray, int] | None:
    """Costs above each position's cheapest player and what is left of the budget for
    them; None if a position has too few players or money is short.

    Every squad holds exactly quotas[p] players of position p, so paying each
    position's cheapest price up front leaves the choice unchanged and shrinks the
    money axis.  So does leaving out money that no choice of players can spend.
    """
    floors = np.zeros(len(quotas), dtype=np.int64)
    for p, q in enumerate(quotas):
        if q > 0:
            priced = costs[pos_idx == p]
            if priced.size < q:
                return None
            floors[p] = priced.min()
    left = int(budget - sum(int(q) * int(f) for q, f in zip(quotas, floors)))
    above = costs - floors[pos_idx]
    most = sum(int(np.sort(above[pos_idx == p])[-q:].sum()) for p, q in enumerate(quotas) if q > 0)
    return (above, min(left, most)) if left >= 0 else None


def squad_uses(costs: np.ndarray, team_idx: np.ndarray, budget: int,
               cap: int) -> tuple[np.ndarray, np.ndarray]:
    """What each player takes of the money and of the places of every club, and how much
    there is of each."""
    clubs, club = np.unique(team_idx, return_inverse=True)
    return (np.column_stack([costs, np.eye(clubs.size)[club]]).astype(float),
            np.array([budget, *[cap] * clubs.size], float))


def relaxed_losses(values: np.ndarray, pos_idx: np.ndarray, quotas: list[int], uses: np.ndarray,
                   rooms: np.ndarray) -> tuple[float, float, np.ndarray]:
    """(known, bound, losses): some squad's total is ``known`` (-inf if none was met), none
    exceeds ``bound``, and none of a squad with player i exceeds ``bound - losses[i]``.

    A squad has ``quotas[p]`` players of each position p, and their ``uses`` add up to at
    most ``rooms``.  Here every use has a price instead of a limit (a Lagrangian
    relaxation), so the best squad is just the best players of each position.  The bounds
    hold at any prices; some steps down the subgradient make them tight.
    """
    scale = np.maximum(uses.max(axis=0), 1)
    uses, rooms = uses / scale, rooms / scale
    places = [(np.flatnonzero(pos_idx == p), q) for p, q in enumerate(quotas) if q > 0]
    prices = kept = np.zeros(len(rooms))
    best, known, pace, stale = np.inf, -np.inf, 1.0, 0
    for _ in range(RELAXATION_STEPS):
        worth = values - uses @ prices
        picked = np.concatenate([rows[np.argpartition(-worth[rows], q - 1)[:q]] for rows, q in places])
        left = rooms - uses[picked].sum(axis=0)
        total = worth[picked].sum() + prices @ rooms
        stale += 1
        if total < best:
            best, kept, stale = total, prices, 0
        elif stale == 4:
            pace, stale = pace / 2, 0
        if left.min() >= 0:
            known = max(known, values[picked].sum())
        move = np.where((prices > 0) | (left < 0), left, 0)
        if best - known < 1 or not move.any():
            break
        aim = max(known, best - 0.03 * abs(best))
        prices = np.maximum(prices - pace * (total - aim) / (move @ move) * move, 0)
    worth, losses = values - uses @ kept, np.full(len(values), np.inf)
    for rows, q in places:
        last = -np.partition(-worth[rows], q - 1)[q - 1]
        losses[rows] = np.maximum(last - worth[rows], 0)
    return known, best + 1 + 1e-9 * abs(best), losses  # more than rounding can take away


def possible_players(costs: np.ndarray, values: np.ndarray, pos_idx: np.ndarray,
                     team_idx: np.ndarray, quotas: list[int], budget: int, cap: int) -> np.ndarray:
    """Boolean mask that holds the players of every optimal squad."""
    if not sum(quotas) or price_floors(costs, pos_idx, quotas, budget) is None:
        return np.ones(len(costs), bool)
    known, bound, losses = relaxed_losses(values, pos_idx, quotas,
                                          *squad_uses(costs, team_idx, budget, cap))
    return losses <= bound - known


def search_squad(costs: np.ndarray, values: np.ndarray, pos_idx: np.ndarray, team_idx: np.ndarray,
                 quotas: list[int], budget: int, cap: int, ids: np.ndarray | None) -> list[int] | None:
    """``solve_squad`` over all the given players."""
    priced = price_floors(costs, pos_idx, quotas, budget)
    if priced is None:
        return None
    if len(costs) == sum(quotas) and costs.sum() <= budget and np.unique(
            team_idx, return_counts=True)[1].max(initial=0) <= cap:
        return list(range(len(costs)))  # no choice is left
    costs, budget = priced
    counted = np.eye(len(quotas), dtype=np.int64)[pos_idx]
    table, saved = fold_clubs(costs, values, counted, team_idx, quotas, budget, cap)
    full = table[tuple(quotas)]
    spent = int(np.argmax(full))  # the lowest cost of the best total
    if full[spent] <= out_of_reach(table.dtype) // 2:
        return None
    args = (saved, (*quotas, spent), int(full[spent]), np.column_stack([counted, costs]).tolist(),
            values.tolist(), cap)
    return trace_squad(*args) if ids is None else first_squad(*args, ids)


def solve_squad(costs: np.ndarray, values: np.ndarray, pos_idx: np.ndarray,
                team_idx: np.ndarray, quotas: list[int], budget: int,
                cap: int, ids: np.ndarray | None = None) -> list[int] | None:
    """Indices of an optimal squad, or None when no squad is feasible.

    Maximises sum(values) with sum(costs) <= budget, exactly ``quotas[p]``
    players of each position p and at most ``cap`` per club.  With ``ids``, ties go
    to the lowest cost and then to the ascending list of ids that comes first.

    Few players can be in an optimal squad.  The search begins with the likeliest and
    ends when its best total is out of reach for every squad with one of the others.
    """
    if price_floors(costs, pos_idx, quotas, budget) is None or not sum(quotas):
        return search_squad(costs, values, pos_idx, team_idx, quotas, budget, cap, ids)
    known, bound, losses = relaxed_losses(values, pos_idx, quotas,
                                          *squad_uses(costs, team_idx, budget, cap))
    ranked, count = np.sort(losses), FIRST_PLAYERS * sum(quotas)
    margin = min(bound - known, ranked[min(count, len(losses)) - 1])
    while True:
        core = np.flatnonzero(losses <= margin)
        found = search_squad(costs[core], values[core], pos_idx[core], team_idx[core], quotas,
                             budget, cap, None if ids is None else ids[core])
        if found is not None:
            chosen = core[found].tolist()
            needed = bound - int(values[chosen].sum())
            if needed <= margin or len(core) == len(losses):
                return chosen
            margin = needed
        elif len(core) == len(losses):
            return None
        else:
            count *= 3
            margin = max(margin, ranked[min(count, len(losses)) - 1])


def _solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
    if pdf.empty:
        return pdf
    quotas = [int(pdf[qc].iloc[0]) for qc in QUOTA_COLS]
    budget, cap = int(pdf["_budget"].iloc[0]), int(pdf["_cap"].iloc[0])
    team_idx, ids = (pd.factorize(pdf[c], sort=True)[0] for c in ("_team", "_id"))
    costs, values = (pdf[c].to_numpy(np.int64) for c in ("_cost", "_mq"))
    order = np.lexsort((ids, costs, -values, team_idx))
    pos_idx = pdf["_pos"].map(POSITION_ORDER.index).to_numpy(np.int64)[order]
    team_idx, ids, costs, values = team_idx[order], ids[order], costs[order], values[order]
    keep = possible_players(costs, values, pos_idx, team_idx, quotas, budget, cap)
    if keep.sum() > sum(quotas):
        keep &= dominance_prune(pos_idx, team_idx, costs, values, ids, quotas, cap)
    keep = np.flatnonzero(keep)
    chosen = solve_squad(costs[keep], values[keep], pos_idx[keep], team_idx[keep], quotas, budget, cap)
    return pdf.iloc[0:0] if chosen is None else pdf.iloc[order[keep[sorted(chosen)]]]


def _prepare(candidates: DataFrame, metric: str, cost_col: str, position_col: str,
             team_col: str, id_col: str, rules: SquadRules | None,
             scenarios: DataFrame | None, metric_name: str | None) -> tuple[DataFrame, list[str]]:
    df = candidates.withColumns({
        "_id": F.col(id_col), "_pos": F.col(position_col), "_team": F.col(team_col),
        "_cost": F.col(cost_col).cast("long"),
        "_mq": F.round(F.col(metric) * F.lit(METRIC_SCALE)).cast("long"),
    })
    if scenarios is None:
        return df.withColumns((rules or SquadRules()).columns()), []
    # The scenario table is a handful of settings rows: read the ones for
    # this metric and give every candidate one row per scenario with an
    # inline array (a generator, not a join against the candidates).
    wanted = (scenario_settings(scenarios)
              .where(F.col("metric") == F.lit(metric_name or metric)).drop("metric").collect())
    if not wanted:
        return (df.withColumns({"scenario": F.lit(None).cast("string"),
                                **SquadRules().columns()}).where(F.lit(False)), ["scenario"])
    fields = list(wanted[0].asDict())
    settings = F.array(*[F.struct(*[F.lit(row[f]).alias(f) for f in fields]) for row in wanted])
    return df.select("*", F.inline(settings)), ["scenario"]


def _scenario_keep_bound(scenarios: DataFrame, metric: str) -> int | None:
    """The largest min(quota, cap) over the scenarios of ``metric``."""
    rows = (scenario_settings(scenarios).where(F.col("metric") == F.lit(metric))
            .select(F.max(F.greatest(*[F.least(F.col(qc), F.col("_cap"))
                                       for qc in QUOTA_COLS])).alias("k")).collect())
    return rows[0]["k"] if rows else None


def select_optimal(candidates: DataFrame, metric: str, group_cols=("league_id", "season"),
                   cost_col: str = "now_cost", position_col: str = "player_position",
                   team_col: str = "team_name", id_col: str = "element",
                   rules: SquadRules | None = None, scenarios: DataFrame | None = None,
                   metric_name: str | None = None) -> DataFrame:
    """Per group, the rows of one squad of maximal total ``metric``.

    With ``scenarios``, each candidate is paired with every scenario whose
    ``metric`` column equals ``metric_name`` (the few settings rows are
    expanded inline on each candidate), groups become (pool, scenario) and
    the result gains a ``scenario`` column.  Infeasible groups give no
    rows; other groups go on.  ``id_col`` may be a number or text.
    """
    df, extra = _prepare(candidates, metric, cost_col, position_col, team_col, id_col,
                         rules, scenarios, metric_name)
    groups = [*group_cols, *extra]
    if scenarios is None:
        r = rules or SquadRules()
        max_keep = max([min(q, r.team_cap) for q in r.quotas.values()] + [0])
    else:
        max_keep = _scenario_keep_bound(scenarios, metric_name or metric)
    survivors = spread_groups(prune_candidates(df, groups, max_keep), groups)
    ship_package(candidates.sparkSession)
    chosen = survivors.groupBy(*groups).applyInPandas(_solve_group, schema=survivors.schema)
    helper = ["_id", "_pos", "_team", "_cost", "_mq", *QUOTA_COLS, "_budget", "_cap"]
    return chosen.drop(*helper)


# ---------------------------------------------------------------------------
# Greedy scan and top-by-quota.

def _greedy_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["_mq", "_id"], ascending=[False, True]).reset_index(drop=True)
    quotas = {p: int(pdf[qc].iloc[0]) for p, qc in zip(POSITION_ORDER, QUOTA_COLS)}
    cap = int(pdf["_cap"].iloc[0])
    size = sum(quotas.values())
    taken_pos: dict = {}
    taken_team: dict = {}
    picks: list[int] = []
    for i, (pos, team) in enumerate(zip(pdf["_pos"].tolist(), pdf["_team"].tolist())):
        if len(picks) == size:
            break
        if taken_pos.get(pos, 0) < quotas.get(pos, 0) and taken_team.get(team, 0) < cap:
            taken_pos[pos] = taken_pos.get(pos, 0) + 1
            taken_team[team] = taken_team.get(team, 0) + 1
            picks.append(i)
    if len(picks) < size:
        return pdf.iloc[0:0].assign(pick=pd.Series(dtype="int32"))
    out = pdf.iloc[picks].copy()
    out["pick"] = np.arange(1, len(picks) + 1, dtype=np.int32)
    return out


def select_greedy(candidates: DataFrame, metric: str, group_cols=("league_id", "season"),
                  cost_col: str = "now_cost", position_col: str = "player_position",
                  team_col: str = "team_name", id_col: str = "element",
                  rules: SquadRules | None = None) -> DataFrame:
    """Scan by metric descending (ties: id ascending) and take a player when
    the position has room and the club has fewer than ``cap`` taken; stop
    at the squad size.  No budget.  A group that never fills gives no rows.

    Only the best ``min(quota, cap)`` of each (position, club) can ever be
    taken, so the sequential scan sees a bounded number of rows per group.
    """
    df, _ = _prepare(candidates, metric, cost_col, position_col, team_col, id_col,
                     rules, None, None)
    groups = list(group_cols)
    df = (df.withColumn("_q", _quota_for(F.col("_pos")))
          .where(F.col("_mq").isNotNull() & F.col("_pos").isNotNull() & F.col("_team").isNotNull()
                 & (F.col("_q") > 0)))
    w = Window.partitionBy(*groups, "_pos", "_team").orderBy(F.col("_mq").desc(), F.col("_id"))
    kept = (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= F.least(F.col("_q"), F.col("_cap")))
            .drop("_rn", "_q"))
    schema = StructType([*kept.schema.fields, StructField("pick", IntegerType())])
    ship_package(candidates.sparkSession)
    picked = spread_groups(kept, groups).groupBy(*groups).applyInPandas(_greedy_group,
                                                                        schema=schema)
    helper = ["_id", "_pos", "_team", "_cost", "_mq", *QUOTA_COLS, "_budget", "_cap"]
    return picked.drop(*helper)


def select_top_by_quota(candidates: DataFrame, metric: str, group_cols=("league_id", "season"),
                        position_col: str = "player_position", id_col: str = "element",
                        rules: SquadRules | None = None) -> DataFrame:
    """Best ``quota`` per position by metric (ties: id), ignoring cost and
    club.  A group where any position cannot fill its quota gives no rows.

    The per-position limit is a window group limit (partial limits run
    before the shuffle); the completeness check then looks only at the
    chosen rows (at most the squad size per group), by windows on them.
    """
    rules = rules or SquadRules()
    quotas = {p: q for p, q in rules.quotas.items() if q > 0}
    groups = list(group_cols)
    qmap = F.create_map(*[x for p, q in quotas.items() for x in (F.lit(p), F.lit(q))])
    df = (candidates.where(F.col(metric).isNotNull())
          .withColumn("_quota", F.try_element_at(qmap, F.col(position_col)))
          .where(F.col("_quota").isNotNull()))
    w = Window.partitionBy(*groups, position_col).orderBy(F.col(metric).desc(), F.col(id_col))
    top = (df.withColumn("rank", F.row_number().over(w))
           .where((F.col("rank") <= F.col("_quota")) & (F.col("rank") <= F.lit(max(quotas.values())))))
    by_position = Window.partitionBy(*groups, position_col)
    by_group = Window.partitionBy(*groups)
    checked = (top.withColumn("_full", (F.count(F.lit(1)).over(by_position) == F.col("_quota"))
                              .cast("int"))
               .withColumn("_ok", (F.min("_full").over(by_group) == 1)
                           & (F.size(F.collect_set(position_col).over(by_group))
                              == F.lit(len(quotas)))))
    return checked.where("_ok").drop("_quota", "_full", "_ok")


def order_slots(df: DataFrame, metric: str, group_cols=("league_id", "season"),
                position_col: str = "player_position", id_col: str = "element",
                slot: str = "slot") -> DataFrame:
    """Number rows 1..n per group: GKP, DEF, MID, FWD, then unknown or NULL
    positions; then the unrounded metric ascending; then id."""
    rank = F.array_position(F.array(*[F.lit(p) for p in POSITION_ORDER[:4]]), F.col(position_col))
    w = Window.partitionBy(*group_cols).orderBy(
        F.nullif(rank, F.lit(0)).asc_nulls_last(), F.col(metric).asc_nulls_last(), F.col(id_col))
    return df.withColumn(slot, F.row_number().over(w).cast("int"))
