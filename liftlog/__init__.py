"""liftlog: strength-training and body-weight analytics on Spark.

The library turns raw workout-set and weigh-in logs (many athletes, one row per
set or reading) into cleaned staging relations, session and personal-record
marts, dashboard reports, data-quality audits, upload loaders, incremental
merges and streaming jobs.  Every step is a DataFrame-to-DataFrame function
built from Spark's own operators, so the same code serves one athlete's log on
a laptop or many athletes' logs on a cluster.

Layout:

* ``liftlog.functions``  column expressions (text normalisation, labels,
  dates, exact decimal means, typing rules for uploaded text)
* ``liftlog.operators``  reusable multi-stage operators (skew-safe row
  positions and sliding windows, series windows, value-count ranks and
  medians, fuzzy links, connected components, group replacement)
* ``liftlog.sources``    raw tables, CSV upload parsing, JSON export and a
  versioned table store with atomic replace
* ``liftlog.plans``      staging, marts, reports, analytics, quality,
  uploads, incremental merges and the full refresh
* ``liftlog.streaming``  Structured Streaming jobs over arriving rows
* ``liftlog.jobs``       ready-to-run jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
