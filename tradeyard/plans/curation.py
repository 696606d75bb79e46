"""Curation jobs over a landing zone's raw files.

Each function takes ``(spark, root)``, where ``root`` holds the zone's tables,
and returns the job's result as a DataFrame. The writing jobs
(:func:`run_curation`, :func:`curate_one_file_job`, :func:`backfill_job`, ...)
take output folders explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.functions.columns import dated_folder_date, folder_date, is_real_date
from tradeyard.operators.curate import Curation
from tradeyard.plans.zone import LandingZone
from tradeyard.sinks.lake import write_processed, write_quarantine, ymd_layout


def curate_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned, enriched rows of every accepted trade file, one per trade id and file."""
    return LandingZone(spark, root).curation.processed


def quarantine_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of accepted files that yield no curated row, with the first failing check.

    Rejected lines, duplicates and the curated rows they are told apart from
    all come from the checked lines, so those are staged once.
    """
    return LandingZone(spark, root).curation.with_staged_checks().quarantine


def refused_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Files refused whole because of their path or header."""
    return LandingZone(spark, root).curation.refused_files


def trade_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file: data lines, curated rows, rejected lines and repeated trade ids."""
    return LandingZone(spark, root).curation.file_quality


def rejection_reasons_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of quarantined lines per rejection reason."""
    c = LandingZone(spark, root).curation.with_staged_checks()
    return (
        c.quarantine.join(c.accepted_files.select("file_path", "yyyymmdd"), "file_path")
        .groupBy("yyyymmdd", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
    )


def run_curation(spark: SparkSession, lines: DataFrame, processed_root: str, quarantine_root: str,
                 **curation_args) -> bool:
    """Curate a lines table: append the rows to the lake, and rejected lines and refused files to the quarantine.

    The lines are parsed and checked once (staged in the shared folder); both
    outputs read the staged checks.

    Returns False, writing nothing, when the input has no data lines (empty
    or header-only files); the run still succeeds.
    """
    if lines.filter(F.col("line_no") > 1).isEmpty():
        return False
    c = Curation(lines, **curation_args).with_staged_checks()
    write_processed(c.rows, processed_root)
    write_quarantine(c.quarantine.unionByName(c.refused_lines), quarantine_root)
    return True


class PathError(ValueError):
    """An input path that names no usable folder date."""


def check_input_path(spark: SparkSession, input_path: str, job_name: str = "curate") -> str:
    """Folder date of a per-file job's input path, or an error naming the path.

    The date is the run of digits after ``yyyymmdd=``; a path without it, or
    with digits that are no real date, fails before any data is read.
    """
    probe = F.lit(input_path)
    digits = spark.range(1).select(
        folder_date(probe).alias("d"), is_real_date(folder_date(probe)).alias("ok")
    ).first()
    if not digits["d"]:
        raise PathError(f"{job_name}: input path has no yyyymmdd= date folder: {input_path}")
    if not digits["ok"]:
        raise PathError(f"{job_name}: folder date {digits['d']} in {input_path} is not a calendar date")
    return digits["d"]


def curate_lines_of_file(spark: SparkSession, lines: DataFrame, input_path: str,
                         job_name: str = "curate") -> DataFrame:
    """Curated rows of the one file ``input_path`` among ``lines``, dated by its path."""
    date = check_input_path(spark, input_path, job_name)

    def this_file(path):
        return F.lit(date), F.lit(None).cast("string")

    return Curation(lines.filter(F.col("file_path") == input_path), date_rule=this_file).processed


def curate_one_file_job(spark: SparkSession, root: str, input_path: str, job_name: str = "curate",
                        processed_root: str | None = None) -> DataFrame:
    """The per-file job: curate the one file named by ``input_path``.

    A path without a real ``yyyymmdd=`` date fails before any data is read,
    naming the path. A header-only or empty file succeeds with no rows. With
    ``processed_root`` the rows are appended to the lake.
    """
    lines = LandingZone(spark, root).raw_lines.filter(F.col("file_path") == input_path)
    rows = curate_lines_of_file(spark, lines, input_path, job_name)
    if processed_root is not None and not lines.filter(F.col("line_no") > 1).isEmpty():
        write_processed(rows, processed_root)
    return rows


def smallest_dated_path(spark: SparkSession, root: str) -> str | None:
    """The smallest raw file path (code-point order) in a ``yyyymmdd=`` folder."""
    row = (
        LandingZone(spark, root)
        .raw_lines.filter(F.col("file_path").startswith("raw/yyyymmdd="))
        .agg(F.min("file_path").alias("p"))
        .first()
    )
    return row["p"] if row else None


def curate_one_file(spark: SparkSession, root: str) -> DataFrame:
    """The per-file job run on the smallest dated file path of the zone."""
    path = smallest_dated_path(spark, root)
    return curate_one_file_job(spark, root, path, job_name="curate_one_file")


def dated_folder_status(path):
    """Backfill rule: ``raw/FOLDER/NAME`` with a real eight-digit date in FOLDER."""
    d = dated_folder_date(path)
    return d, F.when(d.isNull(), F.lit("no_dated_folder"))


def backfill_dated_folders(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows of historic folders whose names contain a date, partitioned by that date."""
    return Curation(LandingZone(spark, root).raw_lines, date_rule=dated_folder_status).processed


def backfill_job(spark: SparkSession, lines: DataFrame, processed_root: str, quarantine_root: str) -> bool:
    return run_curation(spark, lines, processed_root, quarantine_root, date_rule=dated_folder_status)


def write_processed_ymd_layout(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows with the folder date split into year, month and day columns."""
    return ymd_layout(LandingZone(spark, root).curation.processed)
