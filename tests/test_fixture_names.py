"""Clubs that the fixture feed names in more than one way (rows made up for the tests)."""

from pitchside.operators import fixtures


def test_a_club_with_two_feed_names_has_one_row(spark):
    aliases = spark.createDataFrame([(1, "Reds FC", "Reds")], "league_id long, alias string, name string")
    strengths = spark.createDataFrame(
        [(1, "s", "Reds", "Blues", 3, 4), (1, "s", "Reds FC", "Greens", None, 2)],
        "league_id long, season string, home_team string, away_team string, "
        "home_strength int, away_strength int")
    got = {r["team"]: (r["strength_sum"], r["opponents"], r["mean_strength"])
           for r in fixtures.fixture_difficulty(strengths, aliases).collect()}
    assert got == {"Reds": (6, 2, 3.0), "Blues": (3, 1, 3.0), "Greens": (0, 1, 0.0)}

    played = spark.createDataFrame(
        [(1, "s", "Reds", "Blues", 1.0, 2.0), (1, "s", "Greens", "Reds FC", 4.0, 1.0)],
        "league_id long, season string, home_team string, away_team string, "
        "xg_home double, xg_away double")
    rows = fixtures.team_xg_conceded(played, aliases).collect()
    assert [(r["team"], r["n_home"], r["n_away"], r["team_xgc_per_game"]) for r in rows] == [
        ("Reds", 1, 1, 3.0)]
