"""The ingest pipeline from raw messages to dashboard tables: cleaning, then curation."""
