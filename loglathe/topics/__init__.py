"""Partitioned message logs stored as tables, with consumer group offset tracking."""
