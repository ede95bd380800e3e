"""DataFrame operators (DataFrame -> DataFrame) shared by batch and streaming plans.

* ``ingest``: decode, require a sensor id, flag anomalies, defaults, rejects.
* ``latest``: latest-write resolution per key.
* ``windows``: sliding-window statistics and window-end assignment.
* ``series``: ranges, the long series view, per-series reducers, downsampling.
* ``registry``: joins to the sensor registry with a size-checked broadcast.
"""
