"""Batch jobs that build, refresh, repair and publish snapshots."""
