"""Exact selection against brute force on small pools."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.operators import selection
from pitchside.operators.selection import SquadRules, solve_squad

POS = ["GKP", "DEF", "MID", "FWD"]


def brute_force(rows, quotas, budget, cap):
    size = sum(quotas.values())
    best = None
    for combo in itertools.combinations(range(len(rows)), size):
        pos_count = {}
        team_count = {}
        cost = 0
        ok = True
        for i in combo:
            p, t, c, _ = rows[i]
            pos_count[p] = pos_count.get(p, 0) + 1
            team_count[t] = team_count.get(t, 0) + 1
            cost += c
            if team_count[t] > cap:
                ok = False
                break
        if not ok or cost > budget:
            continue
        if any(pos_count.get(p, 0) != q for p, q in quotas.items()):
            continue
        total = sum(rows[i][3] for i in combo)
        if best is None or total > best:
            best = total
    return best


def random_pool(rng, n, n_teams, ties=False):
    rows = []
    for _ in range(n):
        metric = rng.choice([1, 2, 3]) if ties else rng.randint(-5, 40)
        rows.append((rng.choice(POS), rng.randrange(n_teams), rng.randint(4, 12), metric))
    return rows


def solve_rows(rows, quotas, budget, cap):
    q = [quotas.get(p, 0) for p in selection.POSITION_ORDER]
    pidx = np.array([selection.POSITION_ORDER.index(r[0]) for r in rows])
    chosen = solve_squad(np.array([r[2] for r in rows]), np.array([r[3] for r in rows]),
                         pidx, np.array([r[1] for r in rows]), q, budget, cap)
    return chosen


@pytest.mark.parametrize("seed", range(40))
def test_solver_matches_brute_force(seed):
    rng = random.Random(seed)
    quotas = {"GKP": 1, "DEF": 2, "MID": 1, "FWD": 1}
    rows = random_pool(rng, 13, rng.choice([2, 3, 4]), ties=seed % 3 == 0)
    budget = rng.randint(20, 45)
    cap = rng.choice([1, 2, 3])
    expect = brute_force(rows, quotas, budget, cap)
    chosen = solve_rows(rows, quotas, budget, cap)
    if expect is None:
        assert chosen is None
        return
    assert chosen is not None
    assert sum(rows[i][3] for i in chosen) == expect
    assert sum(rows[i][2] for i in chosen) <= budget
    for p, q in quotas.items():
        assert sum(1 for i in chosen if rows[i][0] == p) == q
    teams = [rows[i][1] for i in chosen]
    assert max(teams.count(t) for t in set(teams)) <= cap


def test_spark_pruning_keeps_optimum(spark):
    """Pruned + grouped selection reaches the brute-force optimum per pool,
    with an infeasible pool beside feasible ones."""
    rng = random.Random(7)
    quotas = {"GKP": 1, "DEF": 2, "MID": 2, "FWD": 1, "MNG": 0}
    budget, cap = 40, 2
    data, pools = [], {}
    for pool in range(8):
        rows = random_pool(rng, 14, 4, ties=pool % 2 == 0)
        if pool == 3:  # no forward: infeasible
            rows = [r for r in rows if r[0] != "FWD"]
        pools[pool] = rows
        for i, (p, t, c, m) in enumerate(rows):
            data.append((pool, "s", pool * 100 + i, p, f"club {t}", c, float(m)))
    df = spark.createDataFrame(data, "league_id long, season string, element long, "
                                     "player_position string, team_name string, now_cost int, "
                                     "metric double")
    rules = SquadRules(quotas=quotas, budget=budget, team_cap=cap)
    out = selection.select_optimal(df, "metric", rules=rules).toPandas()
    for pool, rows in pools.items():
        expect = brute_force(rows, {k: v for k, v in quotas.items() if v}, budget, cap)
        got = out[out.league_id == pool]
        if expect is None:
            assert got.empty
        else:
            assert got.metric.sum() == pytest.approx(expect)
            assert got.now_cost.sum() <= budget
            assert got.groupby("team_name").size().max() <= cap


def test_greedy_scan(spark):
    rows = [  # (id, pos, team, metric)
        (1, "GKP", "a", 9.0), (2, "GKP", "a", 8.0), (3, "DEF", "a", 7.0), (4, "DEF", "b", 6.0),
        (5, "GKP", "b", 5.0), (6, "DEF", "b", 4.0), (7, "FWD", "c", 3.0), (8, "FWD", "c", None),
    ]
    df = spark.createDataFrame([(1, "s", i, p, t, 50, m) for i, p, t, m in rows],
                               "league_id long, season string, element long, "
                               "player_position string, team_name string, now_cost int, "
                               "metric double")
    rules = SquadRules(quotas={"GKP": 1, "DEF": 2, "FWD": 1}, team_cap=2)
    out = selection.select_greedy(df, "metric", rules=rules).orderBy("pick").toPandas()
    assert out.element.tolist() == [1, 3, 4, 7]
    assert out.pick.tolist() == [1, 2, 3, 4]


def test_order_slots_unknown_last(spark):
    df = spark.createDataFrame([(1, "MNG", 1.0), (2, "FWD", 0.5), (3, "GKP", 3.0), (4, None, 0.1),
                                (5, "GKP", 2.0)], "element long, player_position string, m double")
    out = selection.order_slots(df.withColumn("league_id", F.lit(1)).withColumn("season", F.lit("s")),
                                "m").orderBy("slot").toPandas()
    assert out.element.tolist() == [5, 3, 2, 4, 1]


@pytest.mark.parametrize("seed", range(60))
def test_dominance_prune_keeps_optimum(seed):
    """Solving the pruned rows reaches the optimum of all rows, on pools
    with many ties, one dominant club and tight budgets."""
    rng = random.Random(1000 + seed)
    quotas = {"GKP": 1, "DEF": 3, "MID": 2, "FWD": 1}
    q = [quotas.get(p, 0) for p in selection.POSITION_ORDER]
    n_teams = rng.choice([2, 3, 5])
    rows = []
    for _ in range(rng.randint(15, 40)):
        team = 0 if rng.random() < 0.4 else rng.randrange(n_teams)
        metric = rng.choice([1, 2, 2, 3]) if seed % 2 else rng.randint(0, 30)
        rows.append((rng.choice(POS), team, rng.choice([4, 5, 5, 6, 8]), metric))
    budget, cap = rng.randint(28, 50), rng.choice([1, 2, 3])
    pidx = np.array([selection.POSITION_ORDER.index(r[0]) for r in rows])
    teams = np.array([r[1] for r in rows])
    costs = np.array([r[2] for r in rows], dtype=np.int64)
    values = np.array([r[3] for r in rows], dtype=np.int64)
    ids = np.arange(len(rows), dtype=np.int64)
    full = solve_squad(costs, values, pidx, teams, q, budget, cap)
    keep = selection.dominance_prune(pidx, teams, costs, values, ids, q, cap)
    pruned = solve_squad(costs[keep], values[keep], pidx[keep], teams[keep], q, budget, cap)
    if full is None:
        assert pruned is None
    else:
        assert pruned is not None
        assert values[keep][pruned].sum() == values[full].sum()


def invented_pool(rng, n):
    """Costs, values, positions and clubs of n players made up for the test; good ones are dear."""
    values = rng.integers(0, 8_000_000, n)
    return (40 + values // 120_000 + rng.integers(0, 30, n), values,
            np.arange(n) % 4, rng.integers(0, 20, n))


@pytest.mark.parametrize("seed", range(6))
def test_search_needs_few_players(seed, monkeypatch):
    costs, values, pos_idx, clubs = invented_pool(np.random.default_rng(seed), 400)
    args = costs, values, pos_idx, clubs, [2, 5, 5, 3, 0], 900, 2
    whole = selection.search_squad(*args, None)
    searched, fold = [], selection.fold_clubs
    monkeypatch.setattr(selection, "fold_clubs", lambda c, *more: searched.append(len(c)) or fold(c, *more))
    chosen = solve_squad(*args)
    assert sorted(chosen) == sorted(whole)
    assert sum(searched) < 200
