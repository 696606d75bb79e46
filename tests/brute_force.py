"""A plain-Python curation of a lines table, used to cross-check the Spark plan."""

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

NY = ZoneInfo("America/New_York")
FIELDS = ["trade_id", "symbol", "price", "quantity", "timestamp"]
TS = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def _utc(text):
    m = TS.match(text)
    if not m:
        return None
    try:
        local = dt.datetime.fromisoformat(m.group(1) + "T" + m.group(2))
    except ValueError:
        return None
    z = m.group(5)
    off = 0
    if z and z.upper() != "Z":
        zz = z.replace(":", "")
        off = (1 if zz[0] == "+" else -1) * (int(zz[1:3]) * 3600 + int(zz[3:5] or 0) * 60)
    return local - dt.timedelta(seconds=off)


def curate(files):
    """files: {path: [(line_no, line), ...]} -> (rows, quarantine, refused)."""
    rows, quarantine, refused = [], [], []
    for path, lines in files.items():
        lines = sorted(lines)
        data = [x for x in lines if x[0] > 1]
        m = re.match(r"^raw/yyyymmdd=([0-9]{8})/", path)
        if not m:
            refused.append((path, "no_date_folder", len(data)))
            continue
        day = m.group(1)
        try:
            dt.datetime.strptime(day, "%Y%m%d")
        except ValueError:
            refused.append((path, "bad_date", len(data)))
            continue
        header = [x[1] for x in lines if x[0] == 1]
        names = [n.strip().strip('"').lower() for n in header[0].lstrip("\ufeff").split(",")] if header else []
        if sorted(names) != sorted(FIELDS):
            refused.append((path, "bad_header", len(data)))
            continue
        pos = {n: i for i, n in enumerate(names)}
        seen = set()
        for line_no, line in data:
            f = next(csv.reader([line])) if line else []
            reason = None
            if len(f) != 5:
                reason = "field_count"
            elif any(x == "" for x in f):
                reason = "empty_field"
            else:
                t, s, p, q, ts = (f[pos[n]] for n in FIELDS)
                price = None
                if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", p):
                    price = Decimal(p).quantize(Decimal("0.0001"), ROUND_HALF_UP)
                    if abs(price) >= Decimal(10) ** 14:
                        price = None
                utc = _utc(ts)
                if not re.fullmatch(r"[+-]?[0-9]+", t) or not -(2**63) <= int(t) < 2**63:
                    reason = "bad_trade_id"
                elif len(s) > 50:
                    reason = "bad_symbol"
                elif price is None:
                    reason = "bad_price"
                elif not re.fullmatch(r"[+-]?[0-9]+", q) or not -(2**31) <= int(q) < 2**31:
                    reason = "bad_quantity"
                elif utc is None:
                    reason = "bad_timestamp"
                elif int(t) in seen:
                    reason = "duplicate_trade_id"
            if reason:
                quarantine.append((path, line_no, reason, line))
                continue
            seen.add(int(t))
            east = utc.replace(tzinfo=dt.timezone.utc).astimezone(NY).replace(tzinfo=None)
            rows.append((path, int(t), s, price, int(q), east, max(Decimal(10000), price * int(q)), day))
    return rows, quarantine, refused
