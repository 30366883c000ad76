"""DataFrame-to-DataFrame operators of the news warehouse."""
