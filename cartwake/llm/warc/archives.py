"""Read and write WARC files as streams on the executors.

Files are opened through Arrow filesystems, so they can be on a shared mount, HDFS, S3, GCS or
Azure.
"""

import hashlib
import zlib
from collections.abc import Iterator
from io import BufferedReader
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.llm.warc.members import GZIP_WBITS, GzipMemberReader
from cartwake.llm.warc.records import (
    CONCURRENT_TO,
    CONTENT_LENGTH,
    FIELDS,
    READ_COLUMNS,
    RESPONSE,
)
from cartwake.llm.workers import SLICE_BYTES, SLICE_ROWS
from cartwake.shipping import ship_library
from cartwake.sources import files

_NEWLINE = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_FIELD_TO_COLUMN = {field.lower(): column for column, field in FIELDS.items()}


def write_archives(
    records: DataFrame, output_dir: str, compression_level: int = 4
) -> int:
    """Write one `.warc.gz` file per partition to a new directory and return the record count.

    Each record is compressed as a separate gzip member. Files are written under a temporary name
    and renamed on completion, so task retries are idempotent and readers never see a partial file.
    Null fields are omitted, and line breaks within a field are percent-encoded.
    """
    spark = records.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    ship_library(spark)
    output_uri = files.qualify_path(spark, output_dir)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (
            content.as_buffer() for batch in batches for content in batch["content"]
        )
        if (first := next(buffers, None)) is None:
            return
        fs, path = FileSystem.from_uri(output_uri)
        fs.create_dir(path)
        temp_path, count = f"{path}/.{uuid4().hex}", 0
        with fs.open_output_stream(temp_path, None, SLICE_BYTES) as stream:
            for buffer in chain([first], buffers):
                stream.write(zlib.compress(buffer, compression_level, GZIP_WBITS))
                count += 1
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz")
        yield pa.record_batch({"records": [count]})

    counts = records.select(_serialise_record().alias("content")).mapInArrow(
        write, "records long"
    )
    num_written = counts.agg(F.sum("records")).first()[0] or 0
    files.touch(spark, f"{output_dir}/_SUCCESS")
    return num_written


def read_archives(
    spark: SparkSession, input_dir: str, response_payloads: bool = True
) -> DataFrame:
    """Read all records from a directory's `.warc` and `.warc.gz` files as `READ_COLUMNS`.

    If `response_payloads` is false, response payloads are returned as null but their size and hash
    are still computed, which is all an index needs. Each corrupt section of a file produces one
    row with an `error` and no record fields, and reading resumes at the next record. A directory
    with no archives produces an empty DataFrame.
    """
    ship_library(spark)
    columns_ddl = ", ".join(f"{name} {dtype}" for name, dtype in READ_COLUMNS.items())
    schema = StructType.fromDDL(f"{columns_ddl}, error string")
    arrow_schema = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch[0].to_pylist())
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(_read_file, uris)):
            if not response_payloads and row.get("record_type") == RESPONSE:
                del row["payload"]
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes > SLICE_BYTES or len(rows) == SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(input_dir).select("_metadata.file_path").mapInArrow(read, schema)


def _serialise_record() -> Column:
    def escape_newlines(text: Column) -> Column:
        return F.replace(
            F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )

    def format_field(field: str, value: Column) -> Column:
        return F.concat(F.lit(f"{field}: "), escape_newlines(value.cast("string")))

    block = [F.coalesce(part, F.lit(b"")) for part in ("http_headers", "payload")]
    header = F.concat_ws(
        _NEWLINE,
        F.lit("WARC/1.1"),
        *(format_field(field, F.col(column)) for column, field in FIELDS.items()),
        F.transform(
            "concurrent_to", lambda record_id: format_field(CONCURRENT_TO, record_id)
        ),
        F.transform("other_fields", escape_newlines),
        format_field(CONTENT_LENGTH, sum(map(F.length, block))),
    )
    return F.concat(
        header.cast("binary"), F.lit(_BLANK_LINE), *block, F.lit(_BLANK_LINE)
    )


def _read_file(address: str) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(address)
    with BufferedReader(fs.open_input_file(path), SLICE_BYTES) as file:
        stream = (
            BufferedReader(GzipMemberReader(file), SLICE_BYTES)
            if path.endswith(".gz")
            else file
        )
        for row in _read_records(stream):
            yield row | {"archive": address}


def _read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield parsed records. On corrupt input, yield one error row and skip to the next record."""
    is_recovering = False
    while True:
        try:
            line = stream.readline(SLICE_BYTES)
            if not line:
                return
            if line.startswith(b"WARC/"):
                is_recovering = False
                yield _read_record(stream)
            elif line.strip() and not is_recovering:
                raise ValueError(f"a record starts with {line[:20]!r}")
        except (ValueError, EOFError, zlib.error) as error:
            if not is_recovering:
                yield {"error": str(error)}
            is_recovering = True


def _read_record(stream: BinaryIO) -> dict:
    """Parse a record's headers and content block. Its version line must already be consumed."""
    row = {"concurrent_to": [], "other_fields": []}
    content_length = -1
    for line in _header_lines(stream):
        field, _, value = line.partition(":")
        field = field.lower()
        if field in _FIELD_TO_COLUMN:
            row[_FIELD_TO_COLUMN[field]] = value.strip()
        elif field == CONCURRENT_TO.lower():
            row["concurrent_to"].append(value.strip())
        elif field == CONTENT_LENGTH.lower():
            content_length = int(value)
        else:
            row["other_fields"].append(line)
    if content_length < 0:
        raise ValueError(f"a record has no {CONTENT_LENGTH}")

    payload = _read_exactly(stream, content_length)
    if row.get("content_type", "").lower().startswith("application/http"):
        headers, blank_line, payload = payload.partition(_BLANK_LINE)
        row["http_headers"] = headers + blank_line
    sha1 = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha1": sha1,
    }


def _header_lines(stream: BinaryIO) -> list[str]:
    """Read headers up to a blank line, unfolding continuation lines that start with whitespace."""
    lines = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and lines:
            lines[-1] += f" {line.strip()}"
        else:
            lines.append(line)
    return lines


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, SLICE_BYTES))):
            raise EOFError("a record is cut short")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
