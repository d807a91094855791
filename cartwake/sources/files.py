"""File utilities for any Hadoop-compatible file system available to Spark."""

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a locally mounted file system."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if absent and return whether it was created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> int:
    """Create an empty file if absent and return its modification time in epoch microseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)
    return fs.getFileStatus(hadoop_path).getModificationTime() * 1000


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths the caller has just created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List entry names starting with `prefix`, minus the prefix. Empty if `folder` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path) or not (statuses := fs.listStatus(hadoop_path)):
        return []
    # Join the paths in the JVM as "{path,path}" to avoid several Py4J calls per entry.
    paths = _get_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _get_jvm_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    _, *entry_names = f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")
    return [
        name.removeprefix(prefix) for name in entry_names if name.startswith(prefix)
    ]


def to_literal_glob(path: str) -> str:
    """Convert a path to a glob that matches only that path.

    A file stream requires an existing directory or a glob. Using a glob also allows a single
    file, or a directory that the producer has not created yet.
    """
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
