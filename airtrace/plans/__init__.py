"""Named queries, each a function ``(spark, tables_folder, **parameters) -> DataFrame``.

* ``ingest``: message log -> decoded readings, stored points, window statistics.
* ``dashboard``: stat panels, series panels, legends, bands, labels, reports.
* ``series``: ranges, selections and reducers over stored points.
* ``store``: compaction, retention, upserts, line protocol and message export.
* ``quality``: registry checks, copies, late readings, rule hits, coverage.
* ``streams``: the streaming queries run to completion over message files.
* ``jobs``: batch jobs that store one batch of the log.
"""
