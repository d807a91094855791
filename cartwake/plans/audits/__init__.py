"""Data quality audits for completeness, freshness and consistency."""
