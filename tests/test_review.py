"""Saved squads in hindsight against every possible squad of a small pool."""

import datetime as dt
import os
import random

from pitchside.operators.review import review_squads
from pitchside.operators.selection import SquadRules
from pitchside.plans.saved import saved_squad_review
from tests.test_transfers import squads

RULES = SquadRules({"GKP": 1, "DEF": 2, "FWD": 1}, budget=26, team_cap=2)


def test_review_equals_brute_force(spark):
    rng = random.Random(5)
    players = [(e, rng.choice(["GKP", "DEF", "DEF", "FWD"]), rng.randrange(3), rng.randint(4, 8)) for e in range(14)]
    days = [dt.date(2026, 1, d) for d in range(1, 20)]
    history = [(e, rng.choice(days), rng.randint(-1, 9)) for e, *_ in players for _ in range(4)]
    # Two scenarios saved on partly different days; one lists a player twice, one an unknown one.
    saved = {("x", 3): [0, 1, 2, 2], ("x", 9): [3, 4, 99], ("x", 19): [5, 6], ("y", 3): [7, 8], ("y", 12): [0, 9]}
    got = review_squads(
        spark.createDataFrame([(1, "s", sc, days[d - 1], e) for (sc, d), squad in saved.items() for e in squad],
                              "league_id long, season string, scenario string, snapshot_date date, element long"),
        spark.createDataFrame([(e, 1, "s", day, p) for e, day, p in history],
                              "element long, league_id long, season string, kickoff_time date, total_points int"),
        spark.createDataFrame([(e, "x", {"GKP": 1, "DEF": 2, "FWD": 4}[p], c, c, cost, 100, 1, "s")
                               for e, p, c, cost in players],
                              "id long, web_name string, element_type long, team long, team_code long, now_cost int, "
                              "chance_of_playing_next_round int, league_id long, season string"),
        spark.createDataFrame([(c, c, f"c{c}", 1, "s") for c in range(3)],
                              "id long, code long, name string, league_id long, season string"),
        spark.createDataFrame([(1, "GKP", 1), (2, "DEF", 2), (4, "FWD", 1)],
                              "id long, singular_name_short string, squad_select int"), RULES).collect()
    assert len(got) == len(saved)
    for r in got:
        later = [days[d - 1] for sc, d in saved if sc == r.scenario and days[d - 1] > r.snapshot_date]
        assert r.next_date == min(later, default=None)
        points = {}
        for e, day, p in history:
            if day >= r.snapshot_date and (not later or day < min(later)):
                points[e] = points.get(e, 0) + p
        assert r.points == sum(points.get(e, 0) for e in set(saved[r.scenario, r.snapshot_date.day]))
        rows = [(1, "s", e, p, c, cost, points[e]) for e, p, c, cost in players if e in points]
        assert r.best_points == max((sum(x[6] for x in s) for s in squads(rows, RULES)), default=None)


def test_review_of_tables(spark, data_root):
    rows = saved_squad_review(spark, os.path.join(data_root, "odd")).toPandas()
    assert len(rows) and not rows.duplicated(["league_id", "season", "scenario", "snapshot_date"]).any()
    assert rows.best_points.notna().any()
