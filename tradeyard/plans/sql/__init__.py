"""Reference SQL of the named queries, in the DuckDB dialect.

Each ``<query>.sql`` file states what a query returns over the zone's tables
(``raw_lines``, ``landed_files``, ``object_events``, ``load_ledger``,
``trades_current``) registered as views. Files marked ``-- uses: curation``
build on the common curation CTEs of ``curation.sql``. The tests compare every
Spark query with its statement.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
USES_CURATION = "-- uses: curation"


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "curation")


def statement(name: str) -> str:
    return compose((HERE / f"{name}.sql").read_text())


def compose(body: str) -> str:
    """A statement body, with the curation CTEs added when it is marked as using them."""
    body = body.strip()
    if USES_CURATION not in body:
        return body if _starts_with_select(body) else f"WITH {body}"
    body = body.replace(USES_CURATION, "").strip()
    common = (HERE / "curation.sql").read_text().strip()
    common = "\n".join(line for line in common.splitlines() if not line.startswith("--"))
    joiner = "\n" if _starts_with_select(body) else ",\n"
    return f"WITH {common}{joiner}{body}"


def _starts_with_select(body: str) -> bool:
    code = "\n".join(line for line in body.splitlines() if not line.strip().startswith("--")).lstrip()
    return code.upper().startswith("SELECT")
