"""Versions of the serving table against a plain replay of the load runs."""

from collections import defaultdict

import pytest

from conftest import data_dir
from tradeyard.operators.history import Schedule, table_after
from tradeyard.plans import history
from tradeyard.plans.zone import LandingZone
from tradeyard.sources import tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def replayed(spark, request):
    """The runs in order and the whole table before the first and after each of them."""
    root = data_dir(request.param)
    z = LandingZone(spark, root)
    table = {r.trade_id: tuple(r)[1:] for r in z.trades_current.collect()}
    by_file = defaultdict(dict)
    for r in z.landed_rows.collect():
        by_file[r.file_path][r.trade_id] = (r.xid, r.price, r.quantity, r.timestamp_eastern, r.order_value, r.yyyymmdd)
    landed = {r.object_key: r.landed_at for r in z.trade_files.collect()}
    loaded = {r.file_name for r in z.load_ledger.collect()}
    runs = sorted(tuple(r) for r in tables.load_runs(spark, root).select("started_at", "run_id", "load_type").collect())
    states = [dict(table)]
    for start, _, kind in runs:
        files = sorted(f for f, at in landed.items() if at < start)
        if kind == "FULL":
            table = {}
        elif kind != "STAGED":
            files = [f for f in files if f not in loaded]
        if kind != "STAGED":
            loaded |= set(files)
        for f in files:
            table = table | by_file[f]
        states.append(table)
    return root, runs, states


def test_history_equals_a_replay(spark, replayed):
    root, runs, states = replayed
    wanted = []
    for trade in set().union(*states):
        version, now = 0, None
        for place, state in enumerate(states):
            run = runs[place - 1][1] if place else None
            if state.get(trade) != now:
                if now is not None:
                    wanted[-1][-1] = run
                now = state.get(trade)
                if now is not None:
                    version += 1
                    wanted.append([trade, *now, version, run, None])
    found = history.serving_table_history(spark, root).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, map(tuple, wanted)))


def test_any_earlier_table_can_be_read_back(spark, replayed):
    root, runs, states = replayed
    versions, schedule = history.serving_table_history(spark, root).persist(), Schedule(tables.load_runs(spark, root))
    for place in (0, 1, len(runs) // 2, len(runs)):
        found = table_after(versions, schedule, runs[place - 1][1] if place else None).collect()
        assert {r.trade_id: tuple(r)[1:] for r in found} == states[place] and len(found) == len(states[place])
    versions.unpersist()


def test_audit_equals_a_comparison_of_tables(spark, replayed):
    root, runs, states = replayed
    wanted = set()
    for (_, run, kind), old, new in zip(runs, states, states[1:]):
        same = sum(old[t] == new[t] for t in old.keys() & new.keys())
        wanted.add((run, kind, len(new.keys() - old), len(old.keys() & new.keys()) - same, len(old.keys() - new), same))
    found = history.load_audit_report(spark, root).collect()
    assert set(map(tuple, found)) == wanted and len(found) == len(runs)


def test_versions_are_found_with_one_sort_of_the_rows(spark):
    versions = history.serving_table_history(spark, data_dir("odd"))
    assert "SortAggregate" not in versions._jdf.queryExecution().executedPlan().toString()


def test_large_files_are_spread_over_more_tasks(spark, monkeypatch):
    root = data_dir("odd")
    usual = history.load_audit_report(spark, root)
    size = LandingZone(spark, root).trade_files.selectExpr("sum(size_bytes)").first()[0]
    monkeypatch.setattr("tradeyard.operators.history.TASK_TEXT", size // 20)
    spread = history.load_audit_report(spark, root)
    assert "REPARTITION_BY_NUM" in spread._jdf.queryExecution().executedPlan().toString()
    assert sorted(spread.collect()) == sorted(usual.collect())
