"""Hot keys: a third of all rows on one key must not change any result."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchside.operators import features, history, selection


def test_hot_history_key_collapses(spark):
    # Made-up rows for the test: 30 players over 10 rounds, plus one match
    # of player 1 delivered 20,000 times (a third of the input), the newest
    # copy carrying a correction.
    rows = [(e, 100 * e + r, r, e % 7, "2025-08-16 18:00:00") for e in range(1, 31)
            for r in range(1, 11)]
    hot = [(1, 101, 1, 3, "2025-08-16 18:00:00")] * 19_999 + [(1, 101, 1, 9, "2025-08-20 09:00:00")]
    schema = "element long, fixture long, round int, total_points int, fetched_at string"
    df = (spark.createDataFrame(rows + hot, schema).repartition(8)
          .withColumn("fetched_at", F.to_timestamp("fetched_at"))
          .withColumns({"league_id": F.lit(1).cast("long"), "season": F.lit("s"),
                        "minutes": F.lit(90), "bonus": F.lit(0)}))
    cur = history.dedupe_history(df)
    assert cur.count() == 300
    assert cur.where("element = 1 AND fixture = 101").first().total_points == 9
    ppg = features.points_per_game(df, 7).toPandas().set_index("element")
    assert ppg.loc[1, "matches"] == 7
    assert ppg.loc[1, "mean_ppg"] == pytest.approx(1.0)
    assert len(ppg) == 30


def test_one_club_holding_a_third_of_a_pool(spark):
    rng = random.Random(5)
    pos = ["GKP", "DEF", "MID", "FWD"]
    rows = []
    for i in range(1500):
        club = "big" if i < 500 else f"club{rng.randrange(12)}"
        rows.append((1, "s", i, rng.choice(pos), club, rng.randint(40, 120),
                     round(rng.uniform(0, 8), 3)))
    df = spark.createDataFrame(rows, "league_id long, season string, element long, "
                                     "player_position string, team_name string, now_cost int, "
                                     "m double")
    got = selection.select_optimal(df, "m").toPandas()
    pdf = pd.DataFrame(rows, columns=["league_id", "season", "element", "player_position",
                                      "team_name", "now_cost", "m"])
    q = [selection.DEFAULT_QUOTAS.get(p, 0) for p in selection.POSITION_ORDER]
    values = np.round(pdf.m.to_numpy() * selection.METRIC_SCALE).astype(np.int64)
    best = selection.solve_squad(
        pdf.now_cost.to_numpy(np.int64), values,
        pdf.player_position.map({p: i for i, p in enumerate(selection.POSITION_ORDER)})
        .to_numpy(np.int64), pd.factorize(pdf.team_name)[0], q, 1000, 3)
    assert got.m.sum() == pytest.approx(values[best].sum() / selection.METRIC_SCALE, abs=1e-5)
    assert got.groupby("team_name").size().max() <= 3
    assert got.now_cost.sum() <= 1000
