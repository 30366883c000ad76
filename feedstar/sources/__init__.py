"""Table readers, RSS parsing, feed fetching and the warehouse sinks."""
