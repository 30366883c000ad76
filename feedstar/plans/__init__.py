"""Jobs: loads, mart refreshes and one runnable job per named query."""
