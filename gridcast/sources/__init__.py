"""Readers and writers: market tables, raw exports and stage outputs."""

from gridcast.sources.tables import FEEDS, FeedSpec, read_table

__all__ = ["FEEDS", "FeedSpec", "read_table"]
