"""Session-level and visit-level analytics."""
