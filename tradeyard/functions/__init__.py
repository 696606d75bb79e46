"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions``, so they run inside the
JVM and join whole-stage code generation; none needs a Python UDF.
"""

from tradeyard.functions.columns import (
    DEFAULT_ZONE,
    ORDER_VALUE_FLOOR,
    csv_header_names,
    dated_folder_date,
    folder_date,
    is_real_date,
    landing_key,
    notional,
    object_id,
    order_value,
    processed_output_path,
    s3_input_path,
    split_csv_line,
    to_local_time,
    trade_file_date,
    utc_date,
)
from tradeyard.functions.parse import parse_decimal, parse_int, parse_long, parse_utc_timestamp

__all__ = [
    "DEFAULT_ZONE",
    "ORDER_VALUE_FLOOR",
    "csv_header_names",
    "dated_folder_date",
    "folder_date",
    "is_real_date",
    "landing_key",
    "notional",
    "object_id",
    "order_value",
    "parse_decimal",
    "parse_int",
    "parse_long",
    "parse_utc_timestamp",
    "processed_output_path",
    "s3_input_path",
    "split_csv_line",
    "to_local_time",
    "trade_file_date",
    "utc_date",
]
