import os

import pytest

from tradeyard.__main__ import main
from tradeyard.plans.curation import PathError
from tradeyard.schemas import PROCESSED_SCHEMA

HEADER = "trade_id,symbol,price,quantity,timestamp"


def put(root, key, lines):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))


def test_command_line_jobs(spark, scratch):
    raw = f"{scratch}/raw"
    put(raw, "yyyymmdd=20260401/a.csv", [HEADER, "1,S,10,1,2026-04-01T15:00:00Z", "2,S,20,1,2026-04-01T15:00:00Z"])
    put(raw, "yyyymmdd=20260402/b.csv", [HEADER, "2,S,21,1,2026-04-02T15:00:00Z"])
    put(raw, "20260403/c.csv", [HEADER, "3,S,30,1,2026-04-03T15:00:00Z"])
    one = main(["curate-file", "--job-name", "j", "--input-path", "raw/yyyymmdd=20260401/a.csv", "--raw-root", raw,
                "--processed-root", f"{scratch}/one", "--mode", "test"], spark)
    assert one["written"] and spark.read.schema(PROCESSED_SCHEMA).parquet(f"{scratch}/one").count() == 2
    with pytest.raises(PathError, match="raw/20260403/c.csv"):
        main(["curate-file", "--job-name", "j", "--input-path", "raw/20260403/c.csv", "--raw-root", raw,
              "--processed-root", f"{scratch}/none"], spark)
    main(["curate", "--raw-root", raw, "--processed-root", f"{scratch}/lake", "--quarantine-root", f"{scratch}/q"], spark)
    assert spark.read.schema(PROCESSED_SCHEMA).parquet(f"{scratch}/lake").count() == 3
    main(["backfill", "--raw-root", raw, "--processed-root", f"{scratch}/bf", "--quarantine-root", f"{scratch}/bq"], spark)
    assert spark.read.schema(PROCESSED_SCHEMA).parquet(f"{scratch}/bf").count() == 4
    loaded = main(["load", "--raw-root", raw, "--tables-root", f"{scratch}/tables"], spark)
    assert loaded["files_processed"] == 2
    staged = main(["staged-load", "--processed-root", f"{scratch}/lake", "--tables-root", f"{scratch}/tables"], spark)
    assert staged["status"] == "SUCCESS"
