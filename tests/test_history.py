"""History merge, streaming restarts, fetch, configuration checks and the
accuracy of the approximate jobs."""

import os
import re
import warnings

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchside.operators import history as hist_ops
from pitchside.session import run_dir
from pitchside.sources import batches, fetch
from pitchside.sources.tables import Tables
from pitchside.streaming import history as streams


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _sorted(df):
    cols = list(df.columns)
    return df.sort_values(cols).reset_index(drop=True)


def test_merge_is_idempotent_and_order_free(spark, folder):
    raw = Tables(spark, folder).match_history
    typed = hist_ops.current_history(raw)
    whole = typed.toPandas()
    path = f"{run_dir(spark, 'merge-test')}/current"
    # Apply in three batches split by fetch time, newest first, then again.
    edges = raw.select(F.percentile_approx(F.unix_micros("fetched_at"), [0.33, 0.66])).first()[0]
    micros = F.unix_micros("fetched_at")
    parts = [raw.where(micros <= edges[0]),
             raw.where((micros > edges[0]) & (micros <= edges[1])),
             raw.where(micros > edges[1])]
    for k, part in enumerate([*reversed(parts), raw, raw]):
        batches.write_batch(hist_ops.current_history(part), path, min(k, 3))
    merged = hist_ops.merge_current(None, batches.read_batches(spark, path)).toPandas()
    assert len(merged) == len(whole)
    pd.testing.assert_frame_equal(_sorted(merged[whole.columns]), _sorted(whole))


def test_history_stream_survives_restart(spark):
    # Made-up rows for the test: one correction arrives after a restart,
    # one late row is older than the stored one and must change nothing.
    rows = [
        (1, 10, 1, "2025-08-16T15:00:00Z", 90, 2, 0, "2025-08-16 18:00:00"),
        (2, 10, 1, "2025-08-16T15:00:00Z", 30, 1, 0, "2025-08-16 18:00:00"),
        (1, 11, 2, "2025-08-23T15:00:00Z", 90, 6, 0, "2025-08-23 18:00:00"),
        (1, 11, 2, "2025-08-23T15:00:00Z", 90, 9, 3, "2025-08-25 09:00:00"),
        (2, 11, 2, "2025-08-23T15:00:00Z", 0, 0, 0, "2025-08-23 18:00:00"),
        (2, 11, 2, "2025-08-23T15:00:00Z", 45, 5, 0, "2025-08-20 09:00:00"),
    ]
    schema = ("element long, fixture long, round int, kickoff_time string, minutes int, "
              "total_points int, bonus int, fetched_at string")
    df = (spark.createDataFrame(rows, schema)
          .withColumn("fetched_at", F.to_timestamp("fetched_at"))
          .withColumns({"league_id": F.lit(7).cast("long"), "season": F.lit("2025-26"),
                        "value": F.lit(50), "expected_goals": F.lit("0.10"),
                        "expected_assists": F.lit("x"), "expected_goal_involvements": F.lit(None),
                        "expected_goals_conceded": F.lit("1.2")}))
    root = run_dir(spark, "stream-test")
    source = f"{root}/source"
    df.where(F.col("fetched_at") < "2025-08-24").coalesce(1).write.parquet(source)
    streams.merge_history_stream(spark, source, df.schema, f"{root}/tables")
    df.where(F.col("fetched_at") >= "2025-08-24").coalesce(1).write.mode("append").parquet(source)
    path = streams.merge_history_stream(spark, source, df.schema, f"{root}/tables")
    cur = streams.current_rows(spark, path).toPandas()
    got = sorted(zip(cur.element, cur.fixture, cur.total_points))
    assert got == [(1, 10, 2), (1, 11, 9), (2, 10, 1), (2, 11, 0)]
    form = streams.form_table(spark, path).toPandas().set_index("element")
    assert form.loc[1, "mean_ppg"] == pytest.approx(5.5)
    assert form.loc[2, "matches"] == 2
    rounds = streams.round_totals(spark, path).toPandas()
    assert sorted(zip(rounds["round"], rounds.points, rounds.players)) == [(1, 3, 2), (2, 9, 2)]


def fake_transport(url, timeout):
    # Made-up service for the test: odd keys answer, even keys time out.
    key = int(url.rsplit("/", 1)[1])
    if key % 2:
        return 200, '{"history": [{"element": %d}]}' % key
    raise TimeoutError("timed out")


def test_fetch_records_failures(spark):
    from pitchside.session import ship_package
    ship_package(spark)
    keys = spark.range(1, 11).withColumnRenamed("id", "player")
    out = fetch.fetch_by_key(keys, "player", "http://service.invalid/element/{key}",
                             transport=fake_transport, partitions=3).toPandas()
    assert sorted(out.key) == list(range(1, 11))
    ok = out[out.error.isna()]
    assert sorted(ok.key) == [1, 3, 5, 7, 9] and (ok.status == 200).all()
    assert out[out.key % 2 == 0].error.str.startswith("TimeoutError").all()


def test_fetch_error_policies(spark):
    from pitchside.session import ship_package
    ship_package(spark)
    keys = spark.range(1, 7).withColumnRenamed("id", "player")
    url = "http://service.invalid/element/{key}"
    skipped = fetch.fetch_by_key(keys, "player", url, transport=fake_transport,
                                 on_error="skip").toPandas()
    assert sorted(skipped.key) == [1, 3, 5]
    with pytest.raises(Exception, match="fetch failed"):
        fetch.fetch_by_key(keys, "player", url, transport=fake_transport,
                           on_error="fail").collect()


def test_a_match_moved_to_another_round_leaves_the_window(spark):
    from pitchside.operators.history import recent_history
    rows = [(1, 10, 1, "s", 38, "2026-01-01", 5), (1, 10, 1, "s", 20, "2026-01-02", 5),
            (1, 11, 1, "s", 37, "2026-01-01", 2)]  # made up: match 10 moved from round 38 to 20
    history = spark.createDataFrame(rows, "element long, fixture long, league_id long, "
                                          "season string, round int, fetched_at string, total_points int")
    assert [(r.fixture, r.round) for r in recent_history(history, 7).collect()] == [(11, 37)]


def test_rounds_without_matches_after_a_move_have_no_form(spark):
    from pitchside.operators.features import season_form_table
    rows = [(1, 10, 1, "s", 38, 1, 5), (1, 10, 1, "s", 20, 2, 5), (1, 11, 1, "s", 22, 1, 2),
            (2, 12, 1, "s", 25, 1, 4)]  # made up: match 10 moved from round 38 to 20
    history = spark.createDataFrame(rows, "element long, fixture long, league_id long, season string, "
                                          "round int, fetched_at int, total_points int")
    got = {(r.element, r["round"]): (r.matches, r.form) for r in season_form_table(history, 4).collect()}
    assert got == {(1, 20): (1, 5.0), (1, 22): (2, 3.5), (1, 25): (1, 2.0), (2, 25): (1, 4.0)}


def test_last_rounds_come_from_one_deduplication(spark, sf001):
    from pitchside.operators.history import recent_history
    plan = recent_history(Tables(spark, sf001).match_history)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_splits_are_not_sorted_before_rows_are_dealt_by_key(spark, capsys):
    rows = spark.range(10).selectExpr("id AS element", "id AS fixture", "timestamp'2025-08-16' AS fetched_at")
    hist_ops.dedupe_history(rows).explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan[plan.index("Exchange"):]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_tables_are_dealt_over_more_tasks(spark):
    df = spark.range(10).withColumn("fixture", F.lit(1))
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert hist_ops.deal_by_key(df, ["id"], hist_ops.TASK_ROWS).rdd.getNumPartitions() <= few
    assert hist_ops.deal_by_key(df, ["id"], 10 * few * hist_ops.TASK_ROWS).rdd.getNumPartitions() > 10 * few


def test_partitions_of_large_tables_are_not_joined(spark):
    assert hist_ops.deal_by_key(spark.range(10), ["id"], 3 * hist_ops.TASK_ROWS).rdd.getNumPartitions() > 3


def test_window_start_compares_rounds_not_matches(spark, monkeypatch):
    # Made-up matches: 20 players, rounds 1 to 6, and a correction that moves the only early match of round 3.
    rows = [(e, r, r, f"2026-01-{10 + r}T15:00:00Z", 1) for e in range(20) for r in range(1, 7)]
    rows += [(99, 7, 3, "2026-01-02T15:00:00Z", 1), (99, 7, 1, "2026-01-02T15:00:00Z", 2)]
    df = spark.createDataFrame([(1, "s", *row) for row in rows], "league_id long, season string, element long, "
                               "fixture long, round int, kickoff_time string, fetched_at int")
    compared, last_rounds = [], hist_ops.last_rounds
    monkeypatch.setattr(hist_ops, "last_rounds", lambda h, *args: compared.append(h.count()) or last_rounds(h, *args))
    (got,) = hist_ops.window_start_date(df, 4).collect()
    assert (got.league_id, got.season, str(got.min_date)) == (1, "s", "2026-01-13")
    assert compared == [6]
