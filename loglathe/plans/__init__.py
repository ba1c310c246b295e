"""Query plan inspection and tuning: size estimates, partitioning, caching and checkpointing."""
