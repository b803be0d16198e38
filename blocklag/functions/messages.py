"""Parse fields from the relay feed's JSON messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    when,
    xxhash64,
)

# `txid` and `size` are read as variants to distinguish strings from other JSON types.
_MESSAGE_SCHEMA = "struct<type:string, txid:variant, hash:string, kind:string, size:variant, time:string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# ISO 8601 basic or extended format: date, hour, optional minutes, seconds and fraction, then the time zone.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
_MISSING_TIME_UNIT_PATTERN = ":(?=[:.])"


def parse_message_fields(text: Column) -> Column:
    """Parse a message's top-level fields. Return null unless the entire text is one well-formed JSON object.

    `from_json` ignores anything after the first value. To detect trailing content, wrap the message in
    an array with a sentinel as the second element, and check that the sentinel is parsed correctly.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"type":"'), sentinel, lit('"}]'))
    parsed = array(
        from_json(wrapped_json, f"array<{_MESSAGE_SCHEMA}>", _STRICT_JSON_OPTIONS)
    )
    validated = F.filter(parsed, lambda items: get(items, 1)["type"] == sentinel)
    return get(get(validated, 0), 0)


def is_json_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return schema_of_variant(value) == "STRING"


def parse_message_size(size: Column) -> Column:
    """Parse a size from a JSON number or a plain decimal string. Return null for anything else."""
    is_numeric = when(
        is_json_string(size), size.cast("string").rlike(_DECIMAL_PATTERN)
    ).otherwise(schema_of_variant(size) != "BOOLEAN")
    return when(is_numeric, size.try_cast("double"))


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in `Z` or a UTC offset. Return null for anything else."""
    extended_iso = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        regexp_replace(extended_iso, _MISSING_TIME_UNIT_PATTERN, ":00").try_cast(
            "timestamp"
        ),
    )
