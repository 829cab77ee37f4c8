"""tickflow: market-tick analytics on Spark.

Ingest of delivered tick records, a keyed tick store, technical indicators,
buy/hold/sell signals and serving queries, all expressed as DataFrame
operators so Catalyst plans them and Spark distributes them.

Sub-packages:

* ``sources``   -- declared-schema readers for the tick tables and stream replays
* ``functions`` -- column-level helpers (exact rounding, text formatting, JSON fields)
* ``operators`` -- DataFrame-in / DataFrame-out building blocks
* ``plans``     -- ready-made jobs that read a table folder and return a result
* ``streaming`` -- Structured Streaming jobs (ingest, feed totals, latest price)
"""

__version__ = "0.1.0"
