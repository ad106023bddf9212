"""Readers of the tracking tables and of the raw ping topic."""

from pingroute.sources.tables import read_table

__all__ = ["read_table"]
