"""Physical plan checks: built-in expressions only, broadcast lookups, pushed filters."""

import contextlib
import io

import pytest

from matchlab.plans import  features, records


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_directory_joins_broadcast(spark, small_dir):
    plan = _plan(records.franchise_season_wins(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_filters_reach_the_scan(spark, small_dir):
    text = _plan(records.games_involving_teams(spark, small_dir))
    assert "PushedFilters: [Or(In(team_home" in text
    assert "ReadSchema: struct<game_id:bigint,schedule_season:int,team_home:string" in text


def test_latest_form_limits_before_shuffle(spark, small_dir):
    plan = _plan(features.latest_form_per_team(spark, small_dir))
    assert "WindowGroupLimit" in plan
