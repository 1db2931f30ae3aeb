"""Feed names are tied to clubs by the matches played, then by alias."""

import os

from pitchside.operators.fixtures import clubs_by_name

POOL = "league_id long, season string"


def test_clubs_by_name(spark):
    # Made-up feed: "Reds" is seen as club 1 twice and as 2 once, "Blues" as 2 and 3 once each,
    # "Greens" only as a club that the pool lacks, "Whites" and "Twins" never.
    games = [(1, "home", "Reds"), (1, "away", "Blues"), (2, "home", "Reds"), (2, "away", "Greens"),
             (3, "home", "Reds"), (3, "away", "Blues"), (4, "home", "Whites"), (4, "away", "Twins"),
             (5, "home", "Greens"), (5, "away", "Nobody")]
    seen = [(1, "home", 1), (2, "home", 1), (3, "home", 2), (1, "away", 3), (3, "away", 2), (2, "away", 77)]
    clubs = [(1, "Red Town"), (2, "Blue Town"), (3, "Green Town"), (4, "White Town"), (5, "Twins"), (6, "Twins")]
    aliases = [("Whites", "White Town"), ("Greens", "Green Town")]
    got = clubs_by_name(
        spark.createDataFrame([(i, 1, "s", side, name) for i, side, name in games],
                              f"id long, {POOL}, side string, name string"),
        spark.createDataFrame([(1, "s", *x) for x in seen], f"{POOL}, fixture long, side string, club long"),
        spark.createDataFrame([(1, "s", *x) for x in clubs], f"{POOL}, id long, name string"),
        spark.createDataFrame([(1, *x) for x in aliases], "league_id long, alias string, name string"))
    assert {r.name: r.club for r in got.collect()} == {"Reds": 1, "Blues": 2, "Greens": 3, "Whites": 4}
