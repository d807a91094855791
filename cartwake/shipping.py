"""Distribute this library to Spark's Python workers."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark.sql import SparkSession

from cartwake.scratch import new_scratch_dir
from cartwake.sources.files import write_bytes

_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library once per SparkContext, so executors do not need it installed."""
    context = spark.sparkContext
    if context in _shipped_to:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files(__package__), __package__):
            archive.writestr(name, source)
    path = f"{new_scratch_dir(spark, 'library')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _shipped_to.add(context)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
