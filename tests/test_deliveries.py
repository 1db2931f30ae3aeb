"""Squads from raw documents: hand-made deliveries with older, failed and cut ones."""

import datetime as dt
import json
import os

import pytest

from pitchside.plans import deliveries
from pitchside.plans.deliveries import READ_DIMENSIONS_SQL
from tests.oracle import assert_same, duckdb_frame

POSITIONS = {"GKP": 2, "DEF": 5, "MID": 5, "FWD": 3}
DOC = "doc_id long, league_id long, season string, fetched_at timestamp, status int, body string"


def dimension_body(prices, extra=()):
    """A made-up document: 8 clubs and 20 players, one more than needed in some positions."""
    teams = [{"id": k, "code": 100 + k, "name": f"Club {k}", "short_name": f"C{k}", "strength": 3}
             for k in range(8)]
    types = [{"id": k + 1, "singular_name_short": p, "squad_select": n}
             for k, (p, n) in enumerate(POSITIONS.items())]
    players = []
    for k, (position, n) in enumerate(POSITIONS.items()):
        for _ in range(n + 1):
            i = len(players)
            players.append({"id": i, "web_name": f"P{i}", "element_type": k + 1, "team": i % 8,
                            "team_code": 100 + i % 8, "now_cost": prices, "status": "a",
                            "chance_of_playing_next_round": None, "selected_by_percent": "1.0"})
    return json.dumps({"teams": teams, "element_types": types, "elements": players + list(extra)})


def player_body(element, points, rounds=(1, 2)):
    return json.dumps({"fixtures": [], "history_past": [], "history": [
        {"element": element, "fixture": 1000 * r + element, "round": r, "total_points": points,
         "minutes": 90, "kickoff_time": "2025-08-16T15:00:00Z"} for r in rounds]})


@pytest.fixture
def folder(spark, tmp_path):
    old, new, last = (dt.datetime(2026, 1, d) for d in (1, 8, 9))
    repeated = {"id": 0, "web_name": "Renamed", "element_type": 1, "team": 0, "team_code": 100,
                "now_cost": 41, "chance_of_playing_next_round": 75}
    good = dimension_body(40, [repeated])
    dimension_docs = [
        (1, 7, "2025-26", old, 200, dimension_body(30)), (2, 7, "2025-26", new, 200, good),
        (3, 7, "2025-26", last, 503, "<html>busy</html>"), (4, 7, "2025-26", last, 200, good[:-40]),
        (5, 8, "2025-26", new, 200, '{"teams": [], "elements": []}'), (6, 8, "2025-26", new, 200, None)]
    player_docs = [(k, k, 7, "2025-26", new, 200, player_body(k, k)) for k in range(19) if k != 5]
    # An older document with better points, a later failure, a cut one, and a player nobody lists.
    player_docs += [(100, 3, 7, "2025-26", old, 200, player_body(3, 50)),
                    (101, 4, 7, "2025-26", last, 503, None),
                    (102, 5, 7, "2025-26", last, 200, player_body(5, 50)[:-9]),
                    (103, 999, 7, "2025-26", last, 200, player_body(999, 50, (30,)))]
    path = str(tmp_path)
    spark.createDataFrame(dimension_docs, DOC).write.parquet(f"{path}/dimension_docs.parquet")
    spark.createDataFrame(player_docs, DOC.replace("doc_id long,", "doc_id long, element long,")
                          ).write.parquet(f"{path}/player_docs.parquet")
    return path


def test_squad_from_documents(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    squad = deliveries.squad_from_documents(spark, folder, out, dt.date(2026, 1, 15)).toPandas()
    # Player 5 has no good document; every position still has its quota or one more.
    players = spark.read.parquet(f"{out}/players").toPandas().set_index("id")
    assert len(players) == 19 and players.web_name[0] == "Renamed" and players.now_cost[0] == 41
    assert set(squad.league_id) == {7} and len(squad) == 15
    assert dict(squad.player_position.value_counts()) == POSITIONS
    assert not {5, 999} & set(squad.element)
    assert squad.squad_total.unique() == [squad.mean_ppg_7.sum()]
    assert squad.set_index("element").mean_ppg_7.get(3, 3) == 3  # the newer document counts
    left_out = spark.read.parquet(f"{out}/players_left_out").collect()
    assert {(r.element, r.reason) for r in left_out} == {(5, "invalid_json")}
    assert [r.league_id for r in spark.read.parquet(f"{out}/pools_left_out").collect()] == [8]
    unusable = spark.read.parquet(f"{out}/unusable_dimensions").collect()
    assert {(r.doc_id, r.reason) for r in unusable} == {
        (3, "status"), (4, "invalid_json"), (5, "invalid_json"), (6, "null_body")}
    assert os.listdir(f"{out}/snapshots") == ["snapshot_date=2026-01-15"]


def test_window_ends_at_the_listed_players_last_round(spark, folder):
    # The unlisted player's match of round 30 would move the window past all others.
    assert deliveries.squad_from_documents(spark, folder).count() == 15


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_dimensions_match_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(deliveries.read_dimensions(spark, folder).toPandas(), duckdb_frame(folder, READ_DIMENSIONS_SQL))
