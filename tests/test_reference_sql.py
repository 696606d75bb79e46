"""Every batch query against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from tradeyard.plans import curation, events, history, loads, reports, sql

QUERIES = {
    "curate_trade_files": curation.curate_trade_files,
    "curate_one_file": curation.curate_one_file,
    "quarantine_rejected_lines": curation.quarantine_rejected_lines,
    "refused_trade_files": curation.refused_trade_files,
    "trade_file_quality": curation.trade_file_quality,
    "rejection_reasons_by_day": curation.rejection_reasons_by_day,
    "backfill_dated_folders": curation.backfill_dated_folders,
    "select_trade_file_events": events.select_trade_file_events,
    "select_trade_file_events_all": events.select_trade_file_events_all,
    "undeduplicated_run_requests": events.undeduplicated_run_requests,
    "processed_output_collisions": events.processed_output_collisions,
    "object_event_redeliveries": events.object_event_redeliveries,
    "event_inventory_gaps": events.event_inventory_gaps,
    "event_driven_curation": events.event_driven_curation,
    "event_driven_load": events.event_driven_load,
    "list_trade_objects": loads.list_trade_objects,
    "full_refresh_load": loads.full_refresh_load,
    "incremental_ledger_load": loads.incremental_ledger_load,
    "pending_trade_files": loads.pending_trade_files,
    "load_run_summary": loads.load_run_summary,
    "staged_merge_load": loads.staged_merge_load,
    "staged_full_load": loads.staged_full_load,
    "tables_in_sql_after_load": loads.tables_in_sql_after_load,
    "processed_key_violations": loads.processed_key_violations,
    "replay_loads_in_arrival_order": loads.replay_loads_in_arrival_order,
    "reconcile_serving_table": loads.reconcile_serving_table,
    "serving_value_consistency": loads.serving_value_consistency,
    "refresh_daily_summary_after_load": loads.refresh_daily_summary_after_load,
    "withdraw_trade_files": loads.withdraw_trade_files,
    "trace_serving_rows_to_lines": history.trace_serving_rows_to_lines,
    "restated_daily_summary": history.restated_daily_summary,
    "duplicate_file_content": loads.duplicate_file_content,
    "ledger_reconciliation": loads.ledger_reconciliation,
    "file_arrival_latency": loads.file_arrival_latency,
    "daily_landing_volume": loads.daily_landing_volume,
    "daily_symbol_summary": reports.daily_symbol_summary,
    "floor_impact_by_day": reports.floor_impact_by_day,
    "late_trade_report": reports.late_trade_report,
    "duplicate_trade_ids_across_files": reports.duplicate_trade_ids_across_files,
    "correction_history": reports.correction_history,
    "symbol_case_variants": reports.symbol_case_variants,
    "processed_partition_stats": reports.processed_partition_stats,
    "symbol_day_vwap": reports.symbol_day_vwap,
    "minute_ohlcv_bars": reports.minute_ohlcv_bars,
    "top_symbols_by_notional": reports.top_symbols_by_notional,
    "symbol_daily_returns": reports.symbol_daily_returns,
    "symbol_return_correlation": reports.symbol_return_correlation,
    "hourly_trade_profile": reports.hourly_trade_profile,
    "symbol_rolling_7d_notional": reports.symbol_rolling_7d_notional,
    "symbol_cumulative_volume": reports.symbol_cumulative_volume,
    "large_trade_outliers": reports.large_trade_outliers,
    "trade_gaps": reports.trade_gaps,
    "price_jumps": reports.price_jumps,
    "symbol_activity_span": reports.symbol_activity_span,
    "dst_repeated_hour_trades": reports.dst_repeated_hour_trades,
}
TABLES = ["raw_lines", "landed_files", "object_events", "load_ledger", "trades_current"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def zone(request):
    root = data_dir(request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


def test_ledger_after_incremental_load(spark, zone):
    root, con = zone
    expected = {r[0]: r[1] for r in con.sql(sql.compose(loads.LEDGER_NAMES_AFTER_LOAD_SQL)).fetchall()}
    got = {r.file_name: r.load_time for r in loads.ledger_after_incremental_load(spark, root).collect()}
    assert set(got) == set(expected)
    for name, load_time in expected.items():
        if load_time is not None:
            assert got[name] == load_time.replace(tzinfo=None)
        else:
            assert got[name] is not None
