"""Shared storage access from the driver and from executor tasks."""
