"""Path, money, time and identity expressions of the trade pipeline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock zone of the processed trades and the order-value floor applied to
# every trade (both are the pipeline's published rules).
DEFAULT_ZONE = "America/New_York"
ORDER_VALUE_FLOOR = 10000

# A trade file lives in a folder named after its date: raw/yyyymmdd=YYYYMMDD/NAME.
TRADE_FILE_PATTERN = r"^raw/yyyymmdd=([0-9]{8})/"
# Historic folders carry the date anywhere in their name: raw/FOLDER/NAME.
DATED_FOLDER_PATTERN = r"^raw/([^/]*)/[^/]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_real_date(digits: Column | str) -> Column:
    """True when eight digits ``YYYYMMDD`` name a real calendar date."""
    d = _col(digits)
    return F.coalesce(
        d.rlike(r"^[0-9]{8}$") & F.try_to_date(d, "yyyyMMdd").isNotNull(), F.lit(False)
    )


def trade_file_date(path: Column | str) -> Column:
    """Folder date of a trade file key ``raw/yyyymmdd=D/...`` when D is a real date, else null."""
    digits = F.regexp_extract(_col(path), TRADE_FILE_PATTERN, 1)
    return F.when(is_real_date(digits), digits)


def folder_date(path: Column | str) -> Column:
    """Digits right after ``yyyymmdd=`` anywhere in a path (empty string when absent)."""
    return F.regexp_extract(_col(path), r"yyyymmdd=([0-9]+)", 1)


def dated_folder_date(path: Column | str) -> Column:
    """Date of a historic folder ``raw/FOLDER/NAME``.

    The first run of exactly eight digits in FOLDER that forms a real date;
    null for files directly under ``raw/``, in deeper folders or in folders
    without such a date.
    """
    folder = F.regexp_extract(_col(path), DATED_FOLDER_PATTERN, 1)
    runs = F.regexp_extract_all(folder, F.lit("[0-9]+"), 0)
    dates = F.filter(runs, lambda r: (F.length(r) == 8) & is_real_date(r))
    return F.try_element_at(dates, F.lit(1))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def to_local_time(utc_wall_clock: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ to the wall-clock time of ``zone``, following daylight saving.

    In the autumn overlap two instants map to one local time; that ambiguity is
    inherent to wall-clock columns and is kept on purpose.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(utc_wall_clock))


def notional(price: Column | str, quantity: Column | str) -> Column:
    """Exact ``price * quantity`` with nulls read as 0 (DECIMAL(29,4) for typed inputs)."""
    p = F.coalesce(_col(price), F.lit(0).cast("decimal(18,4)"))
    q = F.coalesce(_col(quantity), F.lit(0))
    return (p * q).cast("decimal(29,4)")


def order_value(price: Column | str, quantity: Column | str, floor: int = ORDER_VALUE_FLOOR) -> Column:
    """Notional raised to a floor: small and negative trades report the floor.

    The floor overstates traded value for small trades; use :func:`notional`
    when summing real value.
    """
    return F.greatest(F.lit(floor).cast("decimal(29,4)"), notional(price, quantity))


def object_id(bucket: Column | str, key: Column | str) -> Column:
    """Run name of an object: ``csv-`` plus the hex MD5 of ``bucket/key``."""
    return F.concat(F.lit("csv-"), F.md5(F.concat(_col(bucket), F.lit("/"), _col(key))))


def s3_input_path(bucket: Column | str, key: Column | str) -> Column:
    return F.concat(F.lit("s3://"), _col(bucket), F.lit("/"), _col(key))


def processed_output_path(bucket: Column | str, key: Column | str) -> Column:
    """``s3://bucket/processed/`` plus the key's base name with every ``.csv`` turned into ``.parquet``.

    Folders are dropped, so different keys can share an output path.
    """
    base = F.substring_index(_col(key), "/", -1)
    return F.concat(
        F.lit("s3://"), _col(bucket), F.lit("/processed/"), F.replace(base, F.lit(".csv"), F.lit(".parquet"))
    )


def landing_key(path: Column | str, root: str, prefix: str = "raw/") -> Column:
    """Object key of a local file: path relative to ``root``, backslashes as slashes, prefix added."""
    normalized = F.translate(_col(path), "\\", "/")
    root_norm = root.replace("\\", "/").rstrip("/") + "/"
    relative = F.when(
        normalized.startswith(root_norm), F.substring(normalized, len(root_norm) + 1, 1 << 30)
    ).otherwise(normalized)
    return F.concat(F.lit(prefix), relative)


def split_csv_line(line: Column | str, n_fields: int) -> Column:
    """Split one CSV line (comma separated, double quotes, ``""`` as an escaped quote).

    Returns a struct with ``n_fields`` string fields ``f1..fN`` and ``bad``,
    which holds the line when it does not have exactly ``n_fields`` fields.
    Empty fields come back as null or as an empty string.
    """
    fields = ", ".join(f"f{i} STRING" for i in range(1, n_fields + 1))
    text = _col(line)
    # The CSV parser ends the job at 20,480 fields; such a line only needs to be known as too wide.
    wide = (F.length(text) > 20_000) & (F.length(text) - F.length(F.replace(text, F.lit(","))) > 20_000)
    return F.from_csv(
        F.when(wide, F.lit("," * (n_fields + 1))).otherwise(text),
        f"{fields}, bad STRING",
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "bad",
            "escape": '"',
            "quote": '"',
            "sep": ",",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )


def csv_header_names(line: Column | str) -> Column:
    """Header line to a list of lower-case names, ignoring a byte-order mark, spaces and quotes."""
    text = F.regexp_replace(_col(line), r"^\uFEFF", "")
    return F.transform(
        F.split(text, ",", -1),
        lambda name: F.lower(F.regexp_replace(F.trim(name), r'^"(.*)"$', "$1")),
    )
