"""tickwatch: abnormal-move detection for equity and currency quote feeds on Spark.

The library turns raw keyed quote messages into typed quotes, mid prices, spreads and
returns, fits a mean and standard deviation of returns per symbol, flags returns that
fall outside a k-sigma band, and rolls the flags up into per-symbol, per-sector and
per-day reports.  Every operator is a ``DataFrame -> DataFrame`` function, so batch
backfills and Structured Streaming jobs share the same code.

Layout:

* ``sources``   -- declared schemas, table readers, idempotent writers, JDBC.
* ``functions`` -- column expressions (JSON decoding, prices, time, labels).
* ``operators`` -- DataFrame operators (decode, returns, baselines, detection, reports).
* ``plans``     -- named end-to-end queries over a folder of tables.
* ``jobs``      -- batch jobs that write tables (backfills, refits, database sync).
* ``streaming`` -- Structured Streaming jobs built from the same operators.
"""

__all__ = ["session"]
