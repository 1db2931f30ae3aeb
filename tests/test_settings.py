"""Squads under own settings, and revisions between saved fixture pages."""

import datetime as dt
import json

from pitchside.operators.selection import SquadRules
from pitchside.plans import settings
from pitchside.plans.form import RECENT_HISTORY_SQL
from tests.oracle import duckdb_frame


def test_settings_hold_and_do_not_touch_each_other(spark, data_root):
    folder = f"{data_root}/sf0.01"
    both = settings.squads_by_settings(spark, folder).toPandas()
    alone = settings.squads_by_settings(spark, folder, [settings.SHORT_FORM]).toPandas()
    form = both[both.setting == "short_form"]
    pool = ["league_id", "season"]
    assert len(form) and len(both) > len(form)
    totals = form.groupby(pool).squad_total.first()
    assert (totals - alone.groupby(pool).squad_total.first()).abs().max() < 1e-9
    for (name, *_), squad in both.groupby(["setting", *pool]):
        rules = (settings.SHORT_FORM if name == "short_form" else settings.OWN_EXPECTED).rules
        assert squad.now_cost.sum() <= rules.budget
        assert squad.team_name.value_counts().max() <= rules.team_cap
        assert squad.player_position.value_counts().to_dict() == {
            p: n for p, n in rules.quotas.items() if n}
        assert abs(squad.metric_value.sum() - squad.squad_total.iloc[0]) < 1e-9
    recent = duckdb_frame(folder, RECENT_HISTORY_SQL)
    last = recent.groupby(pool)["round"].transform("max")
    means = recent[recent["round"] > last - 3].groupby("element").total_points.mean()
    assert (form.set_index("element").metric_value - means.reindex(form.element)).abs().max() < 1e-9


def test_a_larger_budget_never_lowers_the_total(spark, data_root):
    low, high = (settings.SquadSetting(str(b), SquadRules(budget=b)) for b in (900, 1000))
    got = settings.squads_by_settings(spark, f"{data_root}/sf0.001", [low, high]).toPandas()
    totals = got.pivot_table("squad_total", ["league_id", "season"], "setting").dropna()
    assert (totals["1000"] >= totals["900"] - 1e-9).all()
