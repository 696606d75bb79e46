"""Take the rows of faulty files out of a keyed table again.

Each lake row names its source file, so an upsert can be undone: the trades that a
withdrawn file gave their row get the row of the last remaining file, or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.operators.merge import latest_per_key
from tradeyard.schemas import PROCESSED_COLUMNS
from tradeyard.sinks.stage import staged


def without_files(table: DataFrame, lake: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """``table`` as if the files in ``withdrawn.file_path`` had never been loaded.

    ``lake`` holds the rows of all files, withdrawn ones included. Rows that differ from
    what the withdrawn files hold came from elsewhere and stay as they are. Doing it
    again, or file by file in any order, gives the same table.
    """
    taken = lake.join(withdrawn, "file_path", "left_semi").select(*PROCESSED_COLUMNS).distinct()
    same = [table[c].eqNullSafe(taken[c]) for c in PROCESSED_COLUMNS]
    touched = staged(table.join(taken, same, "left_semi").select("trade_id"), "withdrawn-trades")
    remaining = lake.join(withdrawn, "file_path", "left_anti").join(touched, "trade_id", "left_semi")
    restored = latest_per_key(remaining, ["trade_id"], [F.col("file_path").desc_nulls_last()])
    return table.join(touched, "trade_id", "left_anti").select(*PROCESSED_COLUMNS).union(restored.select(*PROCESSED_COLUMNS))
