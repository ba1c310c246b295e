"""Structured Streaming building blocks: query execution, exactly-once delivery and fault injection."""
