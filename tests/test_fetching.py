"""A fetch that is run again asks only for what is missing."""

import json

from pyspark.sql import functions as F

from pitchside.plans import fetching

HISTORY = ("element long, fixture long, league_id long, season string, round int, kickoff_time string, "
           "minutes int, total_points int, bonus int, value int, expected_goals string, expected_assists string, "
           "expected_goal_involvements string, expected_goals_conceded string")


def body(element, points):
    # A made-up answer with two matches.
    return json.dumps({"history": [{"element": element, "fixture": f, "round": f, "total_points": points,
                                    "kickoff_time": "2025-08-16T15:00:00Z"} for f in (1, 2)]})


def test_later_runs_ask_only_for_missing_players(spark, tmp_path):
    players = spark.createDataFrame([(e, 1, "s") for e in (1, 2, 3, 4, 1)],
                                    "element long, league_id long, season string")
    # Player 1 answers at once, 2 at the second time, 3 with half a body, 4 never.
    answers = {(1, 0): (200, body(1, 5)), (2, 0): (503, None), (2, 1): (200, body(2, 7)),
               **{(3, n): (200, body(3, 9)[:-5]) for n in range(3)}}
    asked = []

    def ask(missing):
        rows = [(r.element, r.requests) for r in missing.collect()]
        asked.append(sorted(rows))
        found = [(10 * e + n, e, 1, "s", *answers.get((e, n), (None, None)),
                  None if (e, n) in answers else "TimeoutError") for e, n in rows]
        return spark.createDataFrame(found, "doc_id long, element long, league_id long, season string, "
                                            "status int, body string, error string").withColumn(
            "fetched_at", F.lit("2026-01-14 10:00:00").cast("timestamp"))

    path = str(tmp_path / "requests")
    for run in range(3):
        fetching.fetch_missing(players, path, run, ask)
    assert asked == [[(1, 0), (2, 0), (3, 0), (4, 0)], [(2, 1), (3, 1), (4, 1)], [(3, 2), (4, 2)]]
    reasons = {(r.element, r.batch): r.reason for r in fetching.saved_requests(spark, path).collect()}
    assert {reasons[k] for k in reasons if k[0] == 3} == {"invalid_json"}
    assert reasons[2, 0] == "status" and reasons[4, 0] == "request" and reasons[1, 0] is None

    flat = spark.createDataFrame(
        [(1, 1, 1, "s", 1, "2025-08-16T15:00:00Z", 90, 1, 0, 50, "0.1", "0.1", "0.2", "1")], HISTORY).withColumn(
        "fetched_at", F.lit("2026-01-15 10:00:00").cast("timestamp"))  # fetched after the answer
    joined = fetching.fetched_history(spark, path, flat)
    got = {r.element: (r.requests, r.response_id, r.matches, r.from_documents, r.points)
           for r in fetching.fetch_summary(players.distinct(), path, joined).collect()}
    assert got == {1: (1, 10, 2, 1, 6), 2: (2, 21, 2, 2, 14), 3: (3, None, 0, 0, 0), 4: (3, None, 0, 0, 0)}
