"""Batch jobs that rebuild, repair, compact and export the stored tables."""
