"""Spark jobs that build current snapshots and reports from append-only retail feeds."""

from lastword.feeds import FEEDS, Feed
from lastword.operators.newest import current_rows, newest_per_key
from lastword.session import build_session
from lastword.sinks.output import Output

__all__ = ["FEEDS", "Feed", "Output", "build_session", "current_rows", "newest_per_key"]
