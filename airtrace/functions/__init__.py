"""Column functions (Column -> Column), all built-in Spark expressions.

* ``decode``: permissive JSON decoding of message values, JSON-object check,
  ISO-8601 event-time parsing.
* ``rules``: threshold rules (anomaly flags, dashboard colour bands, value
  labels), read from a rules table once per query and compiled to one column.
* ``scalar``: the simplified air-quality index, clamping and rounding.
* ``lineproto``: time-series line-protocol text.
"""
