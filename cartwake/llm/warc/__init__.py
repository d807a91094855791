"""Read and write web archive (WARC, ISO 28500) records, and assemble them into captures."""
