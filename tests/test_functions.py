import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradeyard.functions import (
    dated_folder_date,
    is_real_date,
    landing_key,
    object_id,
    order_value,
    parse_decimal,
    parse_int,
    parse_long,
    parse_utc_timestamp,
    processed_output_path,
    to_local_time,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_real_dates(spark):
    assert one(spark, is_real_date(F.lit("20240229")))
    assert not one(spark, is_real_date(F.lit("20250229")))
    assert not one(spark, is_real_date(F.lit("20261340")))
    assert not one(spark, is_real_date(F.lit("2026040")))


def test_strict_numbers(spark):
    assert one(spark, parse_long(F.lit("1000000030072"))) == 1000000030072
    assert one(spark, parse_long(F.lit("1000000030072.0"))) is None
    assert one(spark, parse_int(F.lit("3000000000"))) is None
    assert one(spark, parse_int(F.lit("-400"))) == -400
    assert one(spark, parse_int(F.lit("1.5"))) is None
    assert one(spark, parse_decimal(F.lit("1e5"))) is None
    assert one(spark, parse_decimal(F.lit("$12.50"))) is None
    assert one(spark, parse_decimal(F.lit("0.12345"))) == Decimal("0.1235")
    assert one(spark, parse_decimal(F.lit("-0.12345"))) == Decimal("-0.1235")
    assert one(spark, parse_decimal(F.lit("0.123449999"))) == Decimal("0.1234")
    assert one(spark, parse_decimal(F.lit("123456789012345.5"))) is None


def test_timestamps_are_utc_unless_offset(spark):
    expect = dt.datetime(2025, 11, 3, 14, 30, 5)
    for text in ["2025-11-03T14:30:05Z", "2025-11-03 14:30:05", "2025-11-03T14:30:05+00:00"]:
        assert one(spark, parse_utc_timestamp(F.lit(text))) == expect
    assert one(spark, parse_utc_timestamp(F.lit("2025-11-03T16:30:05+02:00"))) == expect
    assert one(spark, parse_utc_timestamp(F.lit("2025-11-03T14:30:05.123Z"))) == dt.datetime(2025, 11, 3, 14, 30, 5, 123000)
    for bad in ["soon", "NULL", "1760000000", "2025-02-30T10:00:00Z", "2025-11-03"]:
        assert one(spark, parse_utc_timestamp(F.lit(bad))) is None


def test_new_york_wall_clock_follows_daylight_saving(spark):
    def east(text):
        return one(spark, to_local_time(parse_utc_timestamp(F.lit(text))))

    assert east("2026-03-08T06:59:59Z") == dt.datetime(2026, 3, 8, 1, 59, 59)
    assert east("2026-03-08T07:00:00Z") == dt.datetime(2026, 3, 8, 3, 0, 0)
    assert east("2026-11-01T05:30:00Z") == east("2026-11-01T06:30:00Z") == dt.datetime(2026, 11, 1, 1, 30)


def test_order_value_floor_and_exact_product(spark):
    def ov(p, q):
        return one(spark, order_value(F.lit(Decimal(p)).cast("decimal(18,4)"), F.lit(q)))

    assert ov("19.99", 1001) == Decimal("20009.9900")
    assert ov("10.00", 1) == Decimal("10000.0000")
    assert ov("50.00", -400) == Decimal("10000.0000")
    assert ov("1000.00", 5000) == Decimal("5000000.0000")


def test_object_run_naming(spark):
    key = "raw/yyyymmdd=20260401/a.csv"
    assert one(spark, object_id(F.lit("lake"), F.lit(key))) == "csv-6a69e8a139d1bcdae751d185a6506962"
    assert one(spark, processed_output_path(F.lit("lake"), F.lit(key))) == "s3://lake/processed/a.parquet"
    assert one(spark, processed_output_path(F.lit("lake"), F.lit("tmp/x.csv.csv"))) == (
        "s3://lake/processed/x.parquet.parquet"
    )


def test_dated_folders_and_landing_keys(spark):
    cases = {
        "raw/20260401/a.csv": "20260401",
        "raw/yyyymmdd=20260402/a.csv": "20260402",
        "raw/dump_20260403_v2/a.csv": "20260403",
        "raw/misc/a.csv": None,
        "raw/2026040/a.csv": None,
        "raw/a.csv": None,
        "raw/20260401/deeper/a.csv": None,
        "raw/x_20261340_20260405/a.csv": "20260405",
    }
    for path, expected in cases.items():
        assert one(spark, dated_folder_date(F.lit(path))) == expected, path
    assert one(spark, landing_key(F.lit("C:\\in\\yyyymmdd=20260401\\a.csv"), "C:\\in")) == (
        "raw/yyyymmdd=20260401/a.csv"
    )


def test_header_names_ignore_quotes_spaces_case_and_bom(spark):
    from tradeyard.functions import csv_header_names

    names = one(spark, csv_header_names(F.lit('﻿ "Trade_ID" , Symbol,PRICE,quantity ,"timestamp"')))
    assert names == ["trade_id", "symbol", "price", "quantity", "timestamp"]


def test_very_wide_lines_have_the_wrong_field_count(spark):
    from tradeyard.functions.columns import split_csv_line

    rows = spark.createDataFrame([("," * 25_000,), ("1,2,3,4,5",)], "line string").select(split_csv_line("line", 5).alias("p"))
    assert [r.p.bad is None for r in rows.collect()] == [False, True]
