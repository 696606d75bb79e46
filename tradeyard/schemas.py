"""Schemas of the landing, lake and serving tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a processed (curated) trade, in stored order; yyyymmdd is the
# partition column of the lake and the folder date of the source file.
PROCESSED_COLUMNS = ["trade_id", "xid", "price", "quantity", "timestamp_eastern", "order_value", "yyyymmdd"]
TRADE_COLUMNS = ["trade_id", "xid", "price", "quantity", "timestamp_eastern", "order_value"]

PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("xid", T.StringType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp_eastern", T.TimestampNTZType()),
        T.StructField("order_value", T.DecimalType(29, 4)),
        T.StructField("yyyymmdd", T.StringType()),
    ]
)

# Where a lake row came from; stored after the trade's own columns, null in rows written without it.
SOURCE_COLUMNS = ["file_path", "line_no"]
LAKE_SCHEMA = T.StructType(
    [*PROCESSED_SCHEMA.fields[:-1], T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()), PROCESSED_SCHEMA["yyyymmdd"]]
)

# Text of landed CSV objects, one row per line; line 1 is the header.
RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("etag", T.StringType(), False),
    ]
)

OBJECT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField(
            "detail",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField(
                        "object",
                        T.StructType(
                            [
                                T.StructField("key", T.StringType()),
                                T.StructField("size", T.LongType()),
                                T.StructField("etag", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), False), T.StructField("load_time", T.TimestampType())]
)

AUDIT_SCHEMA = T.StructType(
    [T.StructField("label", T.StringType()), T.StructField("load_type", T.StringType()), T.StructField("load_time", T.TimestampType())]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# The order of checks applied to a data line; the first failing one is its reason.
LINE_REJECTION_REASONS = [
    "field_count",
    "empty_field",
    "bad_trade_id",
    "bad_symbol",
    "bad_price",
    "bad_quantity",
    "bad_timestamp",
]
DUPLICATE_REASON = "duplicate_trade_id"

# The header a trade file must carry, in any order and case.
TRADE_FILE_FIELDS = ["trade_id", "symbol", "price", "quantity", "timestamp"]
MAX_SYMBOL_LENGTH = 50
