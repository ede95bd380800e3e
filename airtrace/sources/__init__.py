"""Readers of the message log and stored tables, and partition-overwrite writers.

* ``tables``: ``<base>/<table>.parquet`` readers.
* ``store``: date- and batch-partitioned writes with dynamic overwrite.
"""
