"""Readers for the shop's raw tables and change feeds, and the load step that
conforms rows to the declared schema and quarantines rule-breaking rows."""

from retailstar.sources.raw import LoadResult, conform, load_raw, read_source, read_and_load
from retailstar.sources.feeds import read_feed, read_feed_stream

__all__ = ["LoadResult", "conform", "load_raw", "read_source", "read_and_load", "read_feed",
           "read_feed_stream"]
