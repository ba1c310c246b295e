"""Output sinks: files in several formats, databases, logging and no-op."""
