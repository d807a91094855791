"""The nine dashboard reports, read from the serving tables."""
