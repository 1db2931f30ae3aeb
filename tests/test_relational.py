"""Renames, threshold filters, strict casts and the dimensions document."""

import json
import os

import pandas as pd
import pytest
from pyspark.errors import NumberFormatException

from pitchside.operators.relational import cast_measures, filter_thresholds, rename_and_drop
from pitchside.sources import dimensions


def test_rename_and_drop(spark):
    df = spark.createDataFrame([(1, "a", 2)], "id long, name string, helper int")
    out = rename_and_drop(df, {"id": "element", "absent": "x"}, drop=["helper"])
    assert out.columns == ["element", "name"]


def test_filter_thresholds(spark):
    df = spark.createDataFrame([(1, 100, 5.0), (2, 75, 1.0), (3, None, 9.0), (4, 50, 9.0)],
                               "id long, chance int, score double")
    assert filter_thresholds(df, None).count() == 4
    kept = filter_thresholds(df, {"chance": 75, "score": 2.0}).collect()
    assert [r.id for r in kept] == [1]


def test_cast_measures_is_strict(spark):
    df = spark.createDataFrame([(1, 90, "0.5", "2")], "element long, minutes int, xg string, a string")
    out = cast_measures(df, keys=["element"])
    assert dict(out.dtypes) == {"element": "bigint", "minutes": "int", "xg": "double",
                                "a": "double"}
    bad = spark.createDataFrame([(1, 90, "NaN?")], "element long, minutes int, xg string")
    with pytest.raises(NumberFormatException):
        cast_measures(bad, keys=["element"]).collect()


def _value(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v.item() if hasattr(v, "item") else v


def _render(players, teams, positions):
    def rows(df):
        return [{k: _value(v) for k, v in r.items()} for r in df.to_dict("records")]
    return json.dumps({"elements": rows(players), "teams": rows(teams),
                       "element_types": rows(positions)})


def test_dimensions_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    players = pd.read_parquet(os.path.join(folder, "players.parquet"))
    teams = pd.read_parquet(os.path.join(folder, "teams.parquet"))
    positions = pd.read_parquet(os.path.join(folder, "positions.parquet"))
    docs = []
    for (league, season), p in players.groupby(["league_id", "season"]):
        t = teams[(teams.league_id == league) & (teams.season == season)]
        docs.append((_render(p, t, positions),))
    got = dimensions.read_dimensions(spark.createDataFrame(docs, "body string"))
    back = got["players"].toPandas()
    assert len(back) == len(players)
    merged = back.merge(players, on="id", suffixes=("", "_in"))
    for c in ("web_name", "team", "now_cost", "league_id", "season"):
        assert (merged[c] == merged[f"{c}_in"]).all()
    same_chance = (merged.chance_of_playing_next_round.fillna(-1)
                   == merged.chance_of_playing_next_round_in.fillna(-1))
    assert same_chance.all()
    assert got["teams"].count() == len(teams[teams.set_index(["league_id", "season"]).index
                                             .isin(players.set_index(["league_id", "season"])
                                                   .index.unique())])
    assert got["positions"].count() == len(positions)


def test_dimensions_missing_section_fails(spark):
    # Made-up document for the test: it has no positions section.
    doc = json.dumps({"elements": [], "teams": []})
    with pytest.raises(ValueError, match="missing a section"):
        dimensions.read_dimensions(spark.createDataFrame([(doc,)], "body string"))


def test_top_n_is_a_single_top_k(spark):
    from pitchside.operators.relational import top_n
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(100)], "id long, score double")
    out = top_n(df.repartition(4), "score", 3, "id")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert [r.id for r in out.collect()] == [6, 13, 20]
