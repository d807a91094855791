"""JSON payload parsing and serialization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.schemas import Columns, to_struct_type

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_json_payload(text: Column, fields: Columns) -> Column:
    """Parse JSON text into one column per field. Malformed fields or payloads yield nulls.

    `from_json` is wrapped in a single-row generator because Catalyst would otherwise inline it
    into every filter on a field and parse each payload several times.
    """
    return F.inline(
        F.array(F.from_json(text, to_struct_type(fields), _STRICT_JSON_OPTIONS))
    )


def serialize_json_payload(columns: Iterable[str]) -> Column:
    """Serialize columns as a UTF-8 JSON object with microsecond UTC timestamps, omitting nulls."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS).cast("binary")


def payload_layout(text: Column) -> Column:
    """List a JSON object's top-level fields with the first character of each value.

    Returns (`field`, `opening`) structs, or null if the payload is not an object. Parsed as
    strings, "12" and 12 are indistinguishable, so a space is first inserted after every quote.
    That space is either ignored as whitespace or becomes the `opening` of a string. A null value
    has a null `opening`.
    """
    quote, padded_quote = F.lit('"'), F.lit('" ')
    field_map = F.from_json(
        F.replace(text, quote, padded_quote),
        "map<string, string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.map_entries(field_map),
        lambda entry: F.struct(
            F.replace(F.substr(entry["key"], F.lit(2)), padded_quote, quote).alias(
                "field"
            ),
            F.substring(entry["value"], 1, 1).alias("opening"),
        ),
    )
