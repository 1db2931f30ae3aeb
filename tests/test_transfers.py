"""Transfer plans against every possible squad, and a replayed season against a
plain Python one, on small random pools."""

import itertools
import os
import random

import numpy as np
import pytest

from pitchside.operators import selection, transfers
from pitchside.operators.selection import SquadRules
from pitchside.operators.transfers import TransferTerms
from pitchside.plans import transfers as jobs

RULES = SquadRules({"GKP": 1, "DEF": 2, "FWD": 1}, budget=26, team_cap=2)
SCALE = transfers.EXACT_SCALE


def random_pool(rng, league):
    """(league, season, element, position, club, cost, form) rows with many ties."""
    return [(league, "s", 100 * league + i, rng.choice(["GKP", "DEF", "DEF", "FWD"]),
             rng.choice("ABC"), rng.randint(4, 9), rng.randint(0, 6) / rng.choice([1, 2, 3]))
            for i in range(12)]


def squads(rows, rules=RULES):
    """Every valid squad of a pool."""
    by_position = {p: [r for r in rows if r[3] == p] for p in rules.quotas}
    for parts in itertools.product(*[itertools.combinations(by_position[p], q)
                                     for p, q in rules.quotas.items()]):
        squad = [r for part in parts for r in part]
        clubs = [r[4] for r in squad]
        if sum(r[5] for r in squad) <= rules.budget and max(map(clubs.count, clubs)) <= rules.team_cap:
            yield squad


@pytest.mark.parametrize("terms", [TransferTerms(1, 1.5), TransferTerms(0, 0.0), TransferTerms(2, 4.0)])
def test_plan_equals_brute_force(spark, terms):
    rng = random.Random(4)
    pools = {league: random_pool(rng, league) for league in range(1, 9)}
    # Held squads: some players are in no pool any more, and one pool has none.
    held = {league: {r[2] for r in rng.sample(rows, 4)} | {9999} for league, rows in pools.items() if league != 3}
    candidates = spark.createDataFrame(
        [r for rows in pools.values() for r in rows], "league_id long, season string, element long, "
        "player_position string, team_name string, now_cost int, form double")
    old = spark.createDataFrame([(league, "s", e) for league, ids in held.items() for e in ids],
                                "league_id long, season string, element long")
    got = {r.league_id: r for r in transfers.plan_transfers(candidates, old, "form", RULES, terms).collect()}

    def total(squad):
        return round(sum(r[6] for r in squad), 6)

    wanted = 0
    for league, rows in pools.items():
        valid = list(squads(rows))
        if not valid or league not in held:
            assert league not in got
            continue
        wanted += 1
        best = max(map(total, valid))
        new = {id(s): sum(r[2] not in held[league] for r in s) for s in valid}
        paid, low, moves = min((max(new[id(s)] - terms.free, 0), -total(s), new[id(s)])
                               for s in valid if total(s) >= best - terms.tolerance - 1e-7)
        r = got[league]
        assert (r.paid_transfers, round(r.plan_total, 6), r.transfers) == (paid, -low, moves)
        assert round(r.optimal_total, 6) == best
        chosen = held[league] - set(r.players_out) | set(r.players_in)
        assert any({x[2] for x in s} == chosen and total(s) == -low for s in valid)
        assert r.players_in == sorted(r.players_in) and r.players_out == sorted(r.players_out)
    assert wanted >= 4


def test_ties_go_to_the_cheapest_squad_with_the_first_ids():
    rng = random.Random(9)
    solved = 0
    for league in range(1, 30):
        rows = [(*r[:6], float(rng.randint(0, 2))) for r in random_pool(rng, league)]
        valid = list(squads(rows))
        positions = list(RULES.quotas)
        got = selection.solve_squad(
            np.array([r[5] for r in rows]), np.array([int(r[6]) for r in rows]),
            np.array([positions.index(r[3]) for r in rows]), np.array(["ABC".index(r[4]) for r in rows]),
            list(RULES.quotas.values()), RULES.budget, RULES.team_cap, np.array([r[2] for r in rows]))
        if not valid:
            assert got is None
            continue
        solved += 1
        want = min((-sum(r[6] for r in s), sum(r[5] for r in s), sorted(r[2] for r in s)) for s in valid)
        assert sorted(rows[i][2] for i in got) == want[2]
    assert solved > 10


def plain_replay(rows, rounds, rules):
    """Follow one squad in plain Python; rows: element -> (position, club, {round: (form,
    price, points)})."""
    first = [(0, "s", e, p, c, s[8][1], s[8][0]) for e, (p, c, s) in rows.items() if None not in s[8][:2]]
    valid = list(squads(first, rules))
    if not valid:
        return []
    *_, held = min((-sum(r[6] for r in s), sum(r[5] for r in s), sorted(r[2] for r in s)) for s in valid)
    bank, total, out = rules.budget - sum(rows[e][2][8][1] for e in held), 0, []
    for r in rounds:
        swap = (0, 0, 0)
        for new, old in itertools.product(rows, held) if r > 8 else ():
            (p, c, s), (q, d, t) = rows[new], rows[old]
            if new in held or p != q or None in s[r][:2] or s[r][1] > t[r][1] + bank:
                continue
            if sum(rows[e][1] == c for e in held) - (c == d) >= rules.team_cap:
                continue
            if (gain := s[r][0] - (t[r][0] or 0)) > 0:
                swap = min(swap, (-gain, new, old))
        _, new, old = swap
        if new:
            held = sorted({*held, new} - {old})
            bank += rows[old][2][r][1] - rows[new][2][r][1]
        scored = sum(rows[e][2][r][2] for e in held)
        total += scored
        out.append((r, old or None, new or None, bank, scored, total))
    return out


def test_season_equals_plain_replay(spark):
    rng, last = random.Random(2), 14
    rules = SquadRules({"GKP": 1, "DEF": 2, "FWD": 1}, budget=200, team_cap=2)
    players, history, snapshots, want = [], [], [], {}
    for league in (1, 2, 3):
        rows = {}
        for i in range(24):
            e, k = 100 * league + i, rng.randrange(4)
            position, club = ["GKP", "DEF", "DEF", "FWD"][k], rng.randrange(3)
            players.append((e, "x", [1, 2, 2, 4][k], club, club, 1, 100, league, "s"))
            points = {r: [rng.randint(0, 9) for _ in range(rng.choice([0, 1, 1, 2]))]
                      for r in range(rng.choice([1, 1, 9]), last + 1)}
            prices = {r: rng.randint(40, 60) for r in range(rng.choice([1, 5, 10]), last + 1) if rng.random() < .7}
            history += [(e, 1000 * r + j, r, p, league, "s") for r, own in points.items() for j, p in enumerate(own)]
            snapshots += [(e, r, p) for r, p in prices.items()] * 2
            season = {}
            for r in range(8, last + 1):
                past = [p for x in range(r - 7, r) for p in points.get(x, [])]
                known = [x for x in prices if x <= r]
                season[r] = (round(1e6 * sum(past) / len(past)) if past else None,
                             prices[max(known)] if known else None, sum(points.get(r, [])))
            rows[e] = (position, club, season)
        if league == 3:
            rows = {e: r for e, r in rows.items() if r[0] != "GKP"}  # no squad without a keeper
            players = [p for p in players if p[7] != 3 or p[2] != 1]
        want[league] = plain_replay(rows, range(8, last + 1), rules)
    got = transfers.replay_seasons(
        spark.createDataFrame(history, "element long, fixture long, round int, total_points int, league_id long, "
                                       "season string").selectExpr("*", "timestamp'2026-01-01' AS fetched_at"),
        spark.createDataFrame(snapshots, "element long, round int, now_cost int"),
        spark.createDataFrame(players, "id long, web_name string, element_type long, team long, team_code long, "
                                       "now_cost int, chance_of_playing_next_round int, league_id long, season string"),
        spark.createDataFrame([(c, c, f"c{c}", n, "s") for c in range(3) for n in (1, 2, 3)],
                              "id long, code long, name string, league_id long, season string"),
        spark.createDataFrame([(1, "GKP", 1), (2, "DEF", 2), (4, "FWD", 1)],
                              "id long, singular_name_short string, squad_select int"), rules).collect()
    for league in (1, 2, 3):
        own = sorted((r.round, r.player_out, r.player_in, r.bank, r.points, r.points_so_far)
                     for r in got if r.league_id == league)
        assert own == want[league]
    assert want[1] and want[2] and not want[3] and any(row[1] for row in want[1])


def test_jobs_on_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    plan = jobs.transfer_plan(spark, folder).toPandas()
    assert len(plan) and (plan.plan_total >= plan.optimal_total - 5 - 1e-6).all()
    assert (plan.players_in.map(len) == plan.transfers).all()
    replay = jobs.season_replay(spark, folder).toPandas()
    assert len(replay) and (replay.bank >= 0).all() and replay["round"].min() == 8


def test_transfer_search_needs_few_players(monkeypatch):
    # Players made up for the test; the held squad is one of the worst.
    rng = np.random.default_rng(3)
    values, pos_idx, clubs = rng.integers(0, 3_000_000, 300), np.arange(300) % 4, rng.integers(0, 20, 300)
    held = np.zeros(300, bool)
    for p, q in enumerate((2, 5, 5, 3)):
        own = np.flatnonzero(pos_idx == p)
        held[own[np.argsort(values[own])][:q]] = True
    searched, fold = [], transfers.fold_clubs
    monkeypatch.setattr(transfers, "fold_clubs", lambda c, *more: searched.append(len(c)) or fold(c, *more))
    args = 40 + values // 50_000, values, pos_idx, clubs, held, [2, 5, 5, 3, 0], 1000, 3, 1
    optimum, chosen = transfers.fewest_transfers(*args, 2_000_000)
    assert values[chosen].sum() >= optimum - 2_000_000
    assert sum(searched) < 300
    fewer = (~held[chosen]).sum() - 1
    _, bound, _ = selection.relaxed_losses(
        values, pos_idx, args[5], np.column_stack([args[0], ~held]).astype(float), np.array([1000.0, fewer]))
    assert bound < optimum - 2_000_000  # one transfer less is not enough
