"""Structured Streaming jobs over arriving workout sets, weigh-ins and uploads.

Two sink patterns keep restarts exact:

* append-only results go to Spark's file sink, whose commit log makes each
  micro-batch visible exactly once;
* updatable results (running aggregates, alerts that may be withdrawn) are
  written per micro-batch into ``<table>/batch_id=<n>`` with overwrite, so a
  replayed batch rewrites the same folder.  The current table is the latest
  batch's row for each key (``changelog.current``).
"""
