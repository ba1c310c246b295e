"""Input sources: raw file directories, append-only logs, interchange formats and synthetic events."""
