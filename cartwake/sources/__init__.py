"""Data sources and sinks: message feeds, lake tables and the serving database."""
