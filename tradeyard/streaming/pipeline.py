"""The whole chain as one stream: curate newly landed files, then load them.

Each micro-batch of whole files is curated; the rows are appended to the lake
and rejected lines and refused files to the quarantine; only then are the rows upserted into
the serving table (within a batch the file whose key sorts last wins; between
batches the later batch wins) and the files that gave rows recorded in the
ledger, after the table. A batch that fails to curate loads nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.operators.curate import Curation
from tradeyard.operators.ledger import record_loaded
from tradeyard.operators.merge import latest_per_key, upsert
from tradeyard.schemas import LEDGER_SCHEMA, PROCESSED_COLUMNS, PROCESSED_SCHEMA
from tradeyard.session import apply_plan_settings
from tradeyard.sinks.store import TableStore
from tradeyard.streaming.ingest import BatchMarkers, append_curated

SERVING = "trades"
LEDGER = "etl_control"


def _curate_and_load(store: TableStore, processed_root: str, quarantine_root: str, markers: BatchMarkers):
    def run(batch: DataFrame, batch_id: int) -> None:
        if markers.done(batch_id):
            return
        lines = batch.persist()
        try:
            repeated = markers.begin(batch_id)
            c = Curation(lines).with_staged_checks(f"checked-lines-{batch_id}")
            append_curated(c, processed_root, quarantine_root, repeated)
            rows = c.rows.persist()
            if not rows.isEmpty():
                updates = latest_per_key(rows, ["trade_id"], [F.col("file_path").desc()]).select(*PROCESSED_COLUMNS)
                store.replace(SERVING, upsert(store.read(SERVING, PROCESSED_SCHEMA), updates))
                ledger = store.read(LEDGER, LEDGER_SCHEMA)
                store.append(LEDGER, record_loaded(ledger, rows.select("file_path")), LEDGER_SCHEMA)
            rows.unpersist()
            markers.mark(batch_id)
        finally:
            lines.unpersist()

    return run


def start_pipeline(lines: DataFrame, store: TableStore, processed_root: str, quarantine_root: str,
                   checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the curate-then-load stream over a streaming lines table; returns the StreamingQuery."""
    apply_plan_settings(lines.sparkSession)
    markers = BatchMarkers(lines.sparkSession, f"{checkpoint.rstrip('/')}/_pipeline_commits")
    writer = lines.writeStream.foreachBatch(
        _curate_and_load(store, processed_root, quarantine_root, markers)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
