"""Structured Streaming forms of the pipeline.

* :mod:`tradeyard.streaming.ingest`: landed CSV files curated into the lake as
  they arrive, with progress in a checkpoint (the bookmarked incremental job).
* :mod:`tradeyard.streaming.aggregates`: running per-date symbol totals and
  watermarked one-minute bars over the lake as a stream.
* :mod:`tradeyard.streaming.notifications`: object notifications de-duplicated
  per object, late-file alerts, and the notification-triggered load.
* :mod:`tradeyard.streaming.pipeline`: the whole chain as one stream, curating
  newly landed files and then loading them into the serving table.
"""
