"""Trading and data-quality reports.

Market reports read the serving table as a full rebuild gives it; lake reports
read every curated row (repeats across files included), as the processed lake
holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.operators import analytics as an
from tradeyard.plans.zone import LandingZone
from tradeyard.sinks.stage import staged


def _serving(spark: SparkSession, root: str) -> DataFrame:
    return LandingZone(spark, root).rebuilt


def _staged_serving(spark: SparkSession, root: str) -> DataFrame:
    """The rebuilt serving table written once, for reports that read it in several branches."""
    return staged(_serving(spark, root), "serving")


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return LandingZone(spark, root).curation.rows


def symbol_day_vwap(spark, root):
    """Volume-weighted average price, volume and trades per symbol and New York trade date."""
    return an.symbol_day_vwap(_serving(spark, root))


def minute_ohlcv_bars(spark, root):
    """One-minute open, high, low, close and volume bars per symbol on wall-clock time."""
    return an.minute_bars(_serving(spark, root))


def top_symbols_by_notional(spark, root):
    """The five symbols with the largest traded value on each trade date."""
    return an.top_symbols_by_notional(_serving(spark, root), 5)


def symbol_daily_returns(spark, root):
    """Close-to-close return per symbol over the dates on which it traded."""
    return an.symbol_daily_returns(_serving(spark, root))


def symbol_return_correlation(spark, root):
    """How strongly the daily returns of every two symbols move together."""
    return an.return_correlation(staged(symbol_daily_returns(spark, root), "returns"))


def hourly_trade_profile(spark, root):
    """Trades and traded value by New York hour of day."""
    return an.hourly_trade_profile(_serving(spark, root))


def symbol_rolling_7d_notional(spark, root):
    """Per symbol and date, that date's traded value and the trailing seven days'."""
    return an.symbol_rolling_notional(_serving(spark, root), 7)


def symbol_cumulative_volume(spark, root):
    """Running traded quantity per symbol, trade by trade in time order."""
    return an.symbol_cumulative_volume(_staged_serving(spark, root))


def large_trade_outliers(spark, root):
    """Trades worth more than twenty times the median trade of their symbol and day."""
    return an.large_trade_outliers(_staged_serving(spark, root), 20)


def trade_gaps(spark, root):
    """Longest quiet period between consecutive trades per symbol and date."""
    return an.trade_gaps(_serving(spark, root))


def price_jumps(spark, root):
    """Trades whose price moved more than ten percent from the symbol's previous trade."""
    return an.price_jumps(_staged_serving(spark, root))


def symbol_activity_span(spark, root):
    """Per symbol, first and last trade, active dates and trades."""
    return an.symbol_activity_span(_serving(spark, root))


def approx_distinct_symbols_per_day(spark, root):
    """Estimated distinct symbols per folder date (HyperLogLog, 1 % error)."""
    return an.approx_distinct_symbols(_lake(spark, root))


def approx_order_value_quantiles(spark, root):
    """Approximate median and 95th percentile of order value per symbol."""
    return an.approx_order_value_quantiles(_serving(spark, root))


def heavy_hitter_symbols(spark, root):
    """Per folder date, the symbols carrying at least 5 % of the trades."""
    return an.heavy_hitters(_lake(spark, root), 0.05)


def stratified_trade_sample(spark, root, fraction: float = 0.01, seed: int = 42):
    """A reproducible sample of the serving table in which every symbol appears."""
    return an.stratified_sample(_staged_serving(spark, root), fraction, seed)


def dst_repeated_hour_trades(spark, root):
    """Trades whose wall-clock time falls in the repeated autumn hour."""
    return an.dst_repeated_hour_trades(_serving(spark, root))


def daily_symbol_summary(spark, root):
    """Per folder date and symbol, trades, quantity and order value of the serving table."""
    return an.daily_symbol_summary(_serving(spark, root))


def floor_impact_by_day(spark, root):
    """Per folder date, how much the order-value floor overstates traded value."""
    return an.floor_impact_by_day(_serving(spark, root))


def late_trade_report(spark, root):
    """Per folder date, trades that happened on another date and how far back."""
    return an.late_trade_report(_lake(spark, root))


def duplicate_trade_ids_across_files(spark, root):
    """Trade ids delivered by several files, resends told from corrections."""
    return an.duplicate_trade_ids_across_files(_lake(spark, root))


def correction_history(spark, root):
    """Every file's version of each corrected trade, with its landing time."""
    z = LandingZone(spark, root)
    return an.correction_history(z.curation.rows, z.landed_files)


def symbol_case_variants(spark, root):
    """Symbols written in several forms that differ only by case or spaces."""
    return an.symbol_case_variants(_lake(spark, root))


def processed_partition_stats(spark, root):
    """Per lake partition, files, rows and distinct trade ids."""
    return an.partition_stats(_lake(spark, root))
