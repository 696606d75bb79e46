"""tradeyard: a Spark engine for a trade-file landing zone.

It curates landed CSV trade files into a date-partitioned Parquet lake, keeps a
keyed serving table current through full, ledger-tracked and staged loads,
reacts to object notifications in batch or streaming form, and reports on the
trades and the pipeline's own health. See README.md.
"""

__version__ = "0.1.0"
