"""Sinks: output layout, publishing to stable paths, and state persistence."""
