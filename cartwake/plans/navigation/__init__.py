"""Page navigation analysis."""
