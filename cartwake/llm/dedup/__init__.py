"""Near-duplicate document clustering with circulant MinHash."""
