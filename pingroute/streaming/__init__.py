"""Structured Streaming versions of the tracking jobs.

Each job is a function that builds and starts a streaming query from a
streaming DataFrame and output/checkpoint locations. Per-device state lives in
Spark's state store and survives restarts through the checkpoint; output goes to
exactly-once file sinks.
"""
