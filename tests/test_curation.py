import collections
import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from brute_force import curate as brute_curate
from conftest import data_dir, lines_df
from tradeyard.operators.curate import Curation
from tradeyard.plans import curation as jobs
from tradeyard.schemas import PROCESSED_SCHEMA
from tradeyard.sources import tables

# Hand-written trade file; every line pins down one rule (made up for the test).
X1_LINES = [
    "trade_id,symbol,price,quantity,timestamp",
    "1,SYM001,250.50,100,2026-04-01T10:00:01Z",
    "2,SYM002,10.00,1,2026-04-01T10:00:02Z",
    "3,SYM003,100.00,100,2026-04-01T10:00:03Z",
    "4,SYM001,19.99,1001,2026-04-02T02:00:00Z",
    "5,SYM002,,10,2026-04-01T10:00:05Z",
    "5,SYM002,500.00,30,2026-04-01T10:00:06Z",
    "6,,20.00,10,2026-04-01T10:00:07Z",
    "7,SYM003,30.00",
    "1,SYM009,999.00,999,2026-04-01T11:00:00Z",
    "8,SYM003,50.00,-400,2026-01-15T12:00:00Z",
    "9,SYM004,1000.00,5000,2026-03-08T06:59:59Z",
    "10,SYM004,20.00,600,2026-03-08T07:00:00Z",
    "11,SYM005,20.00,600,2026-11-01T05:30:00Z",
    "12,SYM005,20.00,600,2026-11-01T06:30:00Z",
]
X1_PATH = "raw/yyyymmdd=20260401/a.csv"


def test_cleaning_floor_zone_and_dedup(spark):
    c = Curation(lines_df(spark, {X1_PATH: X1_LINES}))
    got = {r.trade_id: r for r in c.processed.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 8, 9, 10, 11, 12]
    assert got[1].xid == "SYM001" and got[1].order_value == Decimal("25050.0000")
    assert got[2].order_value == got[3].order_value == got[8].order_value == Decimal("10000.0000")
    assert got[4].order_value == Decimal("20009.9900")
    assert got[4].timestamp_eastern == dt.datetime(2026, 4, 1, 22, 0, 0)
    assert got[5].price == Decimal("500.0000")
    assert got[9].timestamp_eastern == dt.datetime(2026, 3, 8, 1, 59, 59)
    assert got[10].timestamp_eastern == dt.datetime(2026, 3, 8, 3, 0, 0)
    assert got[11].timestamp_eastern == got[12].timestamp_eastern == dt.datetime(2026, 11, 1, 1, 30)
    assert {r.yyyymmdd for r in got.values()} == {"20260401"}
    reasons = {(r.line_no, r.reason) for r in c.quarantine.collect()}
    assert reasons == {(6, "empty_field"), (8, "empty_field"), (9, "field_count"), (10, "duplicate_trade_id")}
    assert [(f.name, f.dataType) for f in c.processed.schema] == [(f.name, f.dataType) for f in PROCESSED_SCHEMA]


def test_headers_order_case_bom_and_refusals(spark):
    files = {
        "raw/yyyymmdd=20260401/reordered.csv": ["﻿Trade_ID, Symbol,QUANTITY,price,timestamp", "1,A,7,2.5,2026-04-01T10:00:00Z"],
        "raw/yyyymmdd=20260401/venue.csv": ["trade_id,symbol,price,quantity,timestamp,venue", "2,A,1,1,2026-04-01T10:00:00Z,X"],
        "raw/yyyymmdd=20261340/bad.csv": ["trade_id,symbol,price,quantity,timestamp", "3,A,1,1,2026-04-01T10:00:00Z"],
        "raw/20260401/bare.csv": ["trade_id,symbol,price,quantity,timestamp"],
        "raw/yyyymmdd=20260401/header_only.csv": ["trade_id,symbol,price,quantity,timestamp"],
    }
    c = Curation(lines_df(spark, files))
    rows = c.processed.collect()
    assert [(r.trade_id, r.price, r.quantity) for r in rows] == [(1, Decimal("2.5000"), 7)]
    refused = {(r.file_path, r.reason, r.data_lines) for r in c.refused_files.collect()}
    assert refused == {
        ("raw/yyyymmdd=20260401/venue.csv", "bad_header", 1),
        ("raw/yyyymmdd=20261340/bad.csv", "bad_date", 1),
        ("raw/20260401/bare.csv", "no_date_folder", 0),
    }
    quality = {r.file_path: r for r in c.file_quality.collect()}
    assert quality["raw/yyyymmdd=20260401/header_only.csv"].data_lines == 0
    assert not quality["raw/yyyymmdd=20260401/venue.csv"].accepted


def test_field_rules(spark):
    # Made-up dirty lines, one per rejection reason.
    lines = [
        "trade_id,symbol,price,quantity,timestamp",
        "1,A,abc,1,2026-04-01T10:00:00Z",
        "2,A,1,1.5,2026-04-01T10:00:00Z",
        "3,A,1,3000000000,2026-04-01T10:00:00Z",
        "4,A,1,1,soon",
        "5," + "S" * 51 + ",1,1,2026-04-01T10:00:00Z",
        "6.0,A,1,1,2026-04-01T10:00:00Z",
        '7,"B,C","1.23456",2,2026-04-01 10:00:00',
        "8, D ,1,1,2026-04-01T12:00:00+02:00",
        "",
    ]
    c = Curation(lines_df(spark, {X1_PATH: lines}))
    reasons = {r.line_no: r.reason for r in c.quarantine.collect()}
    assert reasons == {2: "bad_price", 3: "bad_quantity", 4: "bad_quantity", 5: "bad_timestamp", 6: "bad_symbol",
                       7: "bad_trade_id", 10: "field_count"}
    rows = {r.trade_id: r for r in c.processed.collect()}
    assert rows[7].xid == "B,C" and rows[7].price == Decimal("1.2346")
    assert rows[8].xid == " D " and rows[8].timestamp_eastern == dt.datetime(2026, 4, 1, 6, 0)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_brute_force(spark, scale):
    root = data_dir(scale)
    pdf = pd.read_parquet(f"{root}/raw_lines.parquet")
    files = collections.defaultdict(list)
    for path, no, line in zip(pdf.file_path, pdf.line_no, pdf.line):
        files[path].append((int(no), line))
    rows, quarantine, refused = brute_curate(files)
    c = Curation(tables.raw_lines(spark, root))
    got = collections.Counter(
        (r.file_path, r.trade_id, r.xid, r.price, r.quantity, r.timestamp_eastern, r.order_value, r.yyyymmdd)
        for r in c.rows.collect()
    )
    assert got == collections.Counter(rows)
    assert collections.Counter(tuple(r) for r in c.quarantine.collect()) == collections.Counter(quarantine)
    assert sorted(tuple(r) for r in c.refused_files.collect()) == sorted(refused)
    # Law: for each accepted file, data lines = curated rows + quarantined lines.
    for q in c.file_quality.collect():
        assert q.data_lines == q.curated_rows + q.rejected_lines + q.duplicate_lines


def test_one_file_job_checks_the_path(spark, scratch):
    root = data_dir("sf0.01")
    with pytest.raises(jobs.PathError, match="raw/20260401/a.csv"):
        jobs.curate_one_file_job(spark, root, "raw/20260401/a.csv")
    with pytest.raises(jobs.PathError, match="20261340"):
        jobs.curate_one_file_job(spark, root, "raw/yyyymmdd=20261340/a.csv")
    path = jobs.smallest_dated_path(spark, root)
    rows = jobs.curate_one_file_job(spark, root, path, processed_root=f"{scratch}/lake")
    back = spark.read.schema(PROCESSED_SCHEMA).parquet(f"{scratch}/lake")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    # A file with no rows succeeds and writes nothing.
    empty = jobs.curate_one_file_job(spark, root, "raw/yyyymmdd=20260401/missing.csv", processed_root=f"{scratch}/none")
    assert empty.isEmpty()


def test_run_curation_appends_lake_and_quarantine(spark, scratch):
    lines = lines_df(spark, {X1_PATH: X1_LINES})
    assert jobs.run_curation(spark, lines, f"{scratch}/lake", f"{scratch}/quarantine")
    lake = spark.read.schema(PROCESSED_SCHEMA).parquet(f"{scratch}/lake")
    assert lake.count() == 10 and lake.select("yyyymmdd").distinct().first()[0] == "20260401"
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 4
    header_only = lines_df(spark, {X1_PATH: X1_LINES[:1]})
    assert not jobs.run_curation(spark, header_only, f"{scratch}/lake2", f"{scratch}/q2")


def test_plan_parses_each_line_once_and_broadcasts_small_file_table(spark):
    c = Curation(tables.raw_lines(spark, data_dir("sf0.01")))
    plan = c.rows._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    c.rows.collect()
    final = c.rows._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final
