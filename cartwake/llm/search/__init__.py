"""Top-k search over a table: approximate nearest neighbours and exact inner product search."""
