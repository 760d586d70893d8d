"""isobar: a Spark-native warehouse for postcode-sector weather forecasts.

Raw daily, hourly and three-hourly forecast feeds go in; a star schema of one
fact table and four dimensions comes out, with reports, data-quality checks,
approximate statistics and streaming jobs on top. Every operation is a
function from DataFrames to DataFrames, so Catalyst plans each job as a whole.

Package layout:

* ``isobar.functions``  Column expressions (wind classes, calendar parts, points).
* ``isobar.operators``  Reusable relational building blocks (newest row per key,
  surrogate keys, size-checked lookups, runs of consecutive dates).
* ``isobar.sources``    Feed readers with declared schemas and the versioned star store.
* ``isobar.plans``      The warehouse load, the reports and the feed checks.
* ``isobar.streaming``  Structured Streaming jobs that keep tables current.
* ``isobar.jobs``       One ``(spark, source_dir) -> DataFrame`` function per job.
"""

__version__ = "0.1.0"
