"""Curation: landed CSV trade files to typed, cleaned, enriched, de-duplicated rows.

Input is the text of landed files as a lines table ``(file_path, line_no,
line)`` (see :mod:`tradeyard.sources.files` for reading real CSV folders into
that form). The plan:

1. **Files.** Line 1 of every file is its header. A file is accepted when its
   path carries a real folder date and its header names the five trade fields
   once each (any order or case, byte-order mark ignored). Otherwise the whole
   file is refused with a reason. One small row per file.
2. **Lines.** Data lines are split as CSV by Spark's own CSV parser, then
   joined to their file's row (the file table is tiny next to the lines, so
   adaptive execution broadcasts it or, beyond the broadcast limit, splits
   skewed files across tasks), matched to columns by header position, and
   checked field by field. A rejected line keeps the first failing check as its
   reason.
3. **Rows.** Per file and trade id the first valid line (smallest line number)
   becomes the curated row: a ``row_number() = 1`` window ranks valid lines
   first and is planned as a two-stage group limit, so repeated copies of a
   line are thinned before the shuffle. Valid lines that lose are quarantined
   as duplicates. Different files are never merged: repeats across files are
   the loaders' business.

Everything is JVM-side Spark SQL; no Python runs per row.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeyard.functions.columns import (
    TRADE_FILE_PATTERN,
    csv_header_names,
    is_real_date,
    order_value,
    split_csv_line,
    to_local_time,
)
from tradeyard.functions.parse import parse_decimal, parse_int, parse_long, parse_utc_timestamp
from tradeyard.schemas import (
    DUPLICATE_REASON,
    MAX_SYMBOL_LENGTH,
    PROCESSED_COLUMNS,
    TRADE_FILE_FIELDS,
)
from tradeyard.sinks.stage import staged

_SORTED_FIELDS = sorted(TRADE_FILE_FIELDS)


def trade_file_status(path: Column) -> tuple[Column, Column]:
    """(folder date, refusal reason) of a landed path under the trade-file rule.

    The folder must be ``raw/yyyymmdd=D/`` with D eight digits forming a real
    date; otherwise the reason is ``no_date_folder`` or ``bad_date``.
    """
    digits = F.regexp_extract(path, TRADE_FILE_PATTERN, 1)
    reason = (
        F.when(~path.rlike(TRADE_FILE_PATTERN), F.lit("no_date_folder"))
        .when(~is_real_date(digits), F.lit("bad_date"))
    )
    return F.when(reason.isNull(), digits), reason


def header_positions(header_line: Column) -> dict[str, Column]:
    """1-based position of each trade field in a header line, plus ``header_ok``."""
    names = csv_header_names(header_line)
    out = {f"pos_{name}": F.array_position(names, F.lit(name)).cast("int") for name in TRADE_FILE_FIELDS}
    out["header_ok"] = F.coalesce(
        (F.size(names) == len(TRADE_FILE_FIELDS))
        & (F.array_sort(names) == F.array(*[F.lit(n) for n in _SORTED_FIELDS])),
        F.lit(False),
    )
    return out


class Curation:
    """Lazily built DataFrames of one curation over a lines table.

    ``date_rule`` maps the ``file_path`` column to ``(yyyymmdd, reason)``:
    a null reason means the path qualifies and gives the partition date.
    ``zone`` and ``floor`` are the wall-clock zone and order-value floor.
    ``only_files`` (a DataFrame with ``file_path``) restricts the curation to
    those files; the restriction is applied to the one-row-per-file table, so
    the lines are never joined against it.
    """

    def __init__(self, lines: DataFrame, date_rule=trade_file_status, zone: str = "America/New_York",
                 floor: int = 10000, only_files: DataFrame | None = None):
        self.lines = lines.select("file_path", "line_no", "line")
        self.date_rule = date_rule
        self.zone = zone
        self.floor = floor
        self.only_files = only_files

    @cached_property
    def files(self) -> DataFrame:
        """One row per file: folder date, header positions and refusal reason (null when accepted)."""
        date, path_reason = self.date_rule(F.col("file_path"))
        headers = self.lines.filter(F.col("line_no") == 1)
        if self.only_files is not None:
            headers = headers.join(self.only_files.select("file_path"), "file_path", "left_semi")
        pos = header_positions(F.col("line"))
        files = headers.select(
            "file_path",
            date.alias("yyyymmdd"),
            *[c.alias(n) for n, c in pos.items()],
            F.coalesce(path_reason, F.when(~pos["header_ok"], F.lit("bad_header"))).alias("reason"),
        )
        # Written first, its size is known when the join is planned, so the raw text stays in place while it is small.
        return staged(files, "files")

    @cached_property
    def accepted_files(self) -> DataFrame:
        return self.files.filter(F.col("reason").isNull()).drop("reason", "header_ok")

    @cached_property
    def split_lines(self) -> DataFrame:
        """Data lines split as CSV, once per line: fields and wrong field count.

        With ``only_files`` the lines are first semi-joined with those keys (a
        small table, broadcast by adaptive execution when its size allows).
        """
        n = len(TRADE_FILE_FIELDS)
        lines = self.lines.filter(F.col("line_no") > 1)
        if self.only_files is not None:
            lines = lines.join(self.only_files.select("file_path"), "file_path", "left_semi")
        parsed = lines.select("file_path", "line_no", "line", split_csv_line(F.col("line"), n).alias("p"))
        fields = F.array(*[F.col(f"p.f{i}") for i in range(1, n + 1)])
        return parsed.select(
            "file_path",
            "line_no",
            "line",
            fields.alias("fields"),
            ((F.col("line") == "") | F.col("p.bad").isNotNull()).alias("wrong_count"),
        )

    @cached_property
    def checked_lines(self) -> DataFrame:
        """Every data line with its file's refusal reason and, for accepted files, the result of its own checks.

        Lines meet their file's row in a left outer join, so only the small
        per-file side can be broadcast.
        """
        files = self.files.withColumnRenamed("reason", "file_reason").drop("header_ok")
        data = self.split_lines.join(files, "file_path", "left")
        raw = {name: F.get(F.col("fields"), F.col(f"pos_{name}") - 1) for name in TRADE_FILE_FIELDS}
        data = data.select(
            "file_path",
            "line_no",
            "line",
            "yyyymmdd",
            "file_reason",
            "wrong_count",
            F.exists("fields", lambda f: f.isNull() | (f == "")).alias("has_empty"),
            parse_long(raw["trade_id"]).alias("trade_id"),
            raw["symbol"].alias("xid"),
            parse_decimal(raw["price"]).alias("price"),
            parse_int(raw["quantity"]).alias("quantity"),
            parse_utc_timestamp(raw["timestamp"]).alias("timestamp_utc"),
        )
        reason = (
            F.when(F.col("wrong_count"), F.lit("field_count"))
            .when(F.col("has_empty"), F.lit("empty_field"))
            .when(F.col("trade_id").isNull(), F.lit("bad_trade_id"))
            .when(F.length("xid") > MAX_SYMBOL_LENGTH, F.lit("bad_symbol"))
            .when(F.col("price").isNull(), F.lit("bad_price"))
            .when(F.col("quantity").isNull(), F.lit("bad_quantity"))
            .when(F.col("timestamp_utc").isNull(), F.lit("bad_timestamp"))
        )
        return data.withColumn("reason", reason).drop("wrong_count", "has_empty")

    @cached_property
    def classified(self) -> DataFrame:
        """Every data line of an accepted file with its parsed fields and rejection reason."""
        return self.checked_lines.filter(F.col("file_reason").isNull()).drop("file_reason")

    def with_staged_checks(self, purpose: str = "checked-lines") -> "Curation":
        """The same curation with its checked lines written once to the shared folder.

        For jobs that derive several outputs (lake rows and quarantine) from
        one set of lines: the lines are parsed and checked once, and every
        output reads the staged, column-pruned table.
        """
        twin = Curation(self.lines, self.date_rule, self.zone, self.floor, self.only_files)
        twin.__dict__["files"] = self.files
        twin.__dict__["checked_lines"] = staged(self.checked_lines, purpose)
        return twin

    @cached_property
    def valid(self) -> DataFrame:
        return self.classified.filter(F.col("reason").isNull())

    @cached_property
    def rows(self) -> DataFrame:
        """Curated rows with ``file_path``, ``line_no`` and the UTC time kept alongside.

        The window runs over every line of an accepted file with valid lines
        ranked first, and the check result is tested above it: a filter cannot be
        moved below a window, so each line is parsed once, where the check result is
        computed, instead of again inside a pushed-down filter.
        """
        first = Window.partitionBy("file_path", "trade_id").orderBy(_invalid_last(), F.col("line_no"))
        return self._enrich(_first_valid(self.classified, first))

    def latest_per_trade(self, order: list[Column], valid: DataFrame | None = None) -> DataFrame:
        """One row per trade id across files: the first line of the file that ranks first under ``order``.

        Equal to keeping each file's first line per trade id and then the
        winning file's row, but planned as a single ``row_number() = 1`` over
        ``trade_id`` (one shuffle instead of two): within the winning file the
        smallest line number wins. ``valid`` (classified lines) may carry extra
        ordering columns.
        """
        lines = self.classified if valid is None else valid
        w = Window.partitionBy("trade_id").orderBy(_invalid_last(), *order, F.col("line_no").asc())
        return self._enrich(_first_valid(lines, w))

    def _enrich(self, kept: DataFrame) -> DataFrame:
        return kept.select(
            "file_path",
            "line_no",
            "trade_id",
            "xid",
            "price",
            "quantity",
            to_local_time(F.col("timestamp_utc"), self.zone).alias("timestamp_eastern"),
            order_value(F.col("price"), F.col("quantity"), self.floor).alias("order_value"),
            "yyyymmdd",
            "timestamp_utc",
        )

    @cached_property
    def processed(self) -> DataFrame:
        """The curated rows in the lake's column order."""
        return self.rows.select(*PROCESSED_COLUMNS)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Data lines of accepted files that yield no row, with their reason."""
        rejected = self.classified.filter(F.col("reason").isNotNull()).select(
            "file_path", "line_no", "reason", "line"
        )
        duplicates = (
            self.valid.select("file_path", "line_no", "line")
            .join(self.rows.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")
            .select("file_path", "line_no", F.lit(DUPLICATE_REASON).alias("reason"), "line")
        )
        return rejected.unionByName(duplicates)

    @cached_property
    def refused_lines(self) -> DataFrame:
        """All lines of refused files, headers included, with the reason of the file."""
        data = self.checked_lines.filter(F.col("file_reason").isNotNull())
        refused = self.files.filter(F.col("reason").isNotNull()).select("file_path", "reason")
        headers = self.lines.filter(F.col("line_no") == 1).join(refused, "file_path")
        return data.select("file_path", "line_no", F.col("file_reason").alias("reason"), "line").unionByName(
            headers.select("file_path", "line_no", "reason", "line")
        )

    @cached_property
    def data_line_counts(self) -> DataFrame:
        """Data lines per file (line_no > 1), for every file that has a header line."""
        counts = (
            self.lines.groupBy("file_path")
            .agg(F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"))
        )
        return counts

    @cached_property
    def refused_files(self) -> DataFrame:
        """Files refused as a whole, with reason and number of data lines."""
        refused = self.files.filter(F.col("reason").isNotNull()).select("file_path", "reason")
        return refused.join(self.data_line_counts, "file_path").select(
            "file_path", "reason", F.col("data_lines").cast("bigint")
        )

    @cached_property
    def file_quality(self) -> DataFrame:
        """Per file: data lines, curated rows, rejected and duplicate lines.

        Counted from one pass over the checked lines with two aggregations
        that combine on the map side: distinct (file, trade id) pairs of
        valid lines are the curated rows, so no ordering window is needed.
        """
        accepted = F.col("file_reason").isNull()
        ok = accepted & F.col("reason").isNull()
        per_key = self.checked_lines.groupBy(
            "file_path", F.when(ok, F.col("trade_id")).alias("tid"), ok.alias("ok")
        ).agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(accepted & F.col("reason").isNotNull(), 1)).alias("rej"),
        )
        per_file = per_key.groupBy("file_path").agg(
            F.sum("n").alias("data_lines"),
            F.sum("rej").alias("rejected"),
            F.sum(F.when(F.col("ok"), F.col("n"))).alias("valid_lines"),
            F.count(F.when(F.col("ok"), 1)).alias("curated"),
        )
        files = self.files.select("file_path", F.col("reason").isNull().alias("accepted"))
        out = files.join(per_file, "file_path", "left")

        def zero(c: str) -> Column:
            return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

        return out.select(
            "file_path",
            "accepted",
            zero("data_lines").alias("data_lines"),
            F.when(F.col("accepted"), zero("curated")).otherwise(0).cast("bigint").alias("curated_rows"),
            F.when(F.col("accepted"), zero("rejected")).otherwise(zero("data_lines")).cast("bigint").alias("rejected_lines"),
            F.when(F.col("accepted"), zero("valid_lines") - zero("curated")).otherwise(0).cast("bigint").alias("duplicate_lines"),
        )


def _invalid_last() -> Column:
    return F.col("reason").isNotNull().asc()


def _first_valid(lines: DataFrame, window: Window) -> DataFrame:
    ranked = lines.withColumn("_rn", F.row_number().over(window))
    return ranked.filter((F.col("_rn") == 1) & F.col("reason").isNull())


def curate(lines: DataFrame, **kwargs) -> DataFrame:
    """Curated trade rows (lake columns) of a lines table."""
    return Curation(lines, **kwargs).processed
