"""Define the WARC record schema and build records from web pages."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.skew import stored_lookup

REQUEST = "request"
RESPONSE = "response"
REVISIT = "revisit"
METADATA = "metadata"

# Standard WARC header fields that have a dedicated column.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CONCURRENT_TO = "WARC-Concurrent-To"
CONTENT_LENGTH = "Content-Length"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Remaining headers go in `other_fields`. The content block is `http_headers` followed by `payload`.
COLUMNS = dict.fromkeys(FIELDS, "string") | {
    "concurrent_to": "array<string>",
    "other_fields": "array<string>",
    "http_headers": "binary",
    "payload": "binary",
}
# The reader adds the size and hex SHA-1 of the payload as read, and the source file.
READ_COLUMNS = COLUMNS | {
    "payload_bytes": "long",
    "payload_sha1": "string",
    "archive": "string",
}

# The base-32 alphabets of Spark's `conv` and of RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTML_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_record(**values: Column | str) -> Column:
    """Build a struct with all `COLUMNS`, defaulting unspecified fields to null."""
    fields = (
        F.lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in COLUMNS.items()
    )
    return F.struct(*fields)


def make_record_id(*parts: Column | str) -> Column:
    """Hash `parts` into a deterministic record ID, so that task retries produce the same IDs."""
    digest = F.md5(F.to_json(F.array(*parts)))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    replacement = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return F.regexp_replace(digest, pattern, replacement)


def sha1_to_base32(sha1: Column | str) -> Column:
    """Convert a hex SHA-1 digest to the Base32 encoding used in WARC files."""
    chunks = (
        F.conv(F.substring(sha1, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
    return F.translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def build_page_records(
    pages: DataFrame, fetched_at: datetime, min_bytes: int = 0
) -> DataFrame:
    """Convert each row of `page_id`, `url` and `html` to a WARC record, keeping its `page_id`.

    Payloads of at least `min_bytes` are deduplicated: the page with the highest ID becomes the
    response, and the others become revisits that refer to it and have an empty payload. The
    aggregation groups by digest rather than by payload.

    Null `html` becomes an empty payload, a null URL becomes `about:blank`, and a null ID sorts
    lowest. Duplicate rows produce identical records, which `assemble_captures` deduplicates.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    df = df.withColumn("sha1", F.sha1("payload"))
    df = df.withColumn(
        "record_id", make_record_id(F.col("page_id").cast("string"), "url", "sha1")
    )
    original_id = F.max(F.struct("page_id", "record_id"))["record_id"].alias("original")
    duplicates = (
        df.filter(F.length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(F.count("*").alias("copies"), original_id)
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.col("original") != F.col("record_id")
    record = build_record(
        record_type=F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        record_id=F.col("record_id"),
        date=f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        target_uri=F.coalesce("url", F.lit("about:blank")),
        refers_to=F.when(is_revisit, F.col("original")),
        profile=F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        payload_digest=F.concat(F.lit("sha1:"), sha1_to_base32("sha1")),
        content_type="application/http; msgtype=response",
        http_headers=F.format_string(_HTML_HEADERS, F.length("payload")),
        payload=F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
    )
    joined = stored_lookup(df, duplicates, ["sha1"], "left")
    return joined.select("page_id", record.alias("record")).select(
        "page_id", "record.*"
    )
