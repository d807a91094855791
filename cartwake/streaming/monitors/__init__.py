"""Streaming monitors that each maintain one live table for operations or merchandising.

Each monitor is a module exposing `start(spark, source, warehouse, options)` and the `TABLE` spec
of its output, which can be read through `warehouse.gold(TABLE)`.
"""
