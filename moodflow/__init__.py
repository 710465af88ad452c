"""moodflow: sentiment analytics over short public posts, built on Spark.

The package ingests raw JSON posts, filters them by watchlist, language or
keyword, trains a word-embedding plus logistic-regression classifier with
MLlib, scores posts and keeps a per-minute sentiment series.  Every job is a
DataFrame plan, so the same operators serve batch backfills and Structured
Streaming queries.

Layout:

* ``functions``  column expressions (post-time parsing, tokens, cleaning, weights)
* ``operators``  DataFrame -> DataFrame transforms
* ``sources``    table, CSV and stream readers
* ``sinks``      archive, topic, CSV and series-table writers
* ``plans``      the batch jobs, one per report or table
* ``streaming``  the long-running streaming jobs
"""

__version__ = "0.1.0"
