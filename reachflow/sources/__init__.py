"""Scans, sources and sinks: stored tables, raw messages, the dated archive,
message publishing, SQL-database tables and keyed/versioned stores."""
