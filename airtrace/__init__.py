"""airtrace: environmental sensor telemetry on Spark.

The package turns a log of JSON sensor messages into stored reading points and
per-location sliding-window statistics, and answers the dashboard's time-series
questions over those stored tables. Every step is a DataFrame transformation, so
the same code serves batch jobs over archived logs and Structured Streaming jobs
over a live topic.

Layout:

* ``airtrace.functions`` - Column -> Column helpers (JSON decoding, timestamp
  parsing, threshold rules, bands, labels, rounding, line-protocol text).
* ``airtrace.operators`` - DataFrame -> DataFrame building blocks (ingest,
  latest-write resolution, windows, series operators, registry joins, checks).
* ``airtrace.sources`` - readers for the message log and the stored tables, and
  writers that overwrite only the partitions a batch touches.
* ``airtrace.plans`` - named queries: dashboard panels, ingest and rollup jobs,
  store maintenance, exports and data-quality reports.
* ``airtrace.streaming`` - the Structured Streaming queries and the job that
  runs them together.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
