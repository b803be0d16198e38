r"""Read and write relational database text dumps: one tab-separated line per row, in `<folder>/<table>`.

Null is `\N`, bytes are hex prefixed with `\\x`, booleans are `t` or `f`, and timestamps are UTC without a zone.
In strings, backslashes, tabs and line breaks are backslash-escaped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    left,
    lit,
    replace,
    size,
    split,
    substr,
    transform,
    unhex,
    unix_micros,
    when,
)

from blocklag.functions.hashes import to_hex
from blocklag.sources.schemas import Table

_NULL = r"\N"
_BYTES_PREFIX = r"\\x"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
# Validation regex per SQL type. A cast alone is too permissive and would truncate sub-microsecond timestamp digits.
_PATTERNS = {
    "binary": r"\\\\x(?:[0-9a-fA-F]{2})*+",
    "boolean": "[tf]",
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|Infinity)|NaN",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?",
    "string": "(?s).*",
}


def write_dump(rows: DataFrame, folder: str, table: Table) -> None:
    """Write `rows` of `table` to a new directory of text files."""
    fields = (
        coalesce(_serialize_field(col(name), sql_type), lit(_NULL))
        for name, sql_type in table.columns.items()
    )
    rows.select(concat_ws("\t", *fields)).write.text(f"{folder}/{table.name}")


def read_dump(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Parse each line into a row of `table`. `reason` and the raw `line` are null unless the line is malformed."""
    fields = col("fields")
    parsed_columns = []
    error_reasons = [when(size(fields) != len(table.columns), "wrong_field_count")]
    for position, (name, sql_type) in enumerate(table.columns.items()):
        field = get(fields, position)
        value = when(
            (field != _NULL) & field.rlike(rf"\A(?:{_PATTERNS[sql_type]})\z"),
            _parse_field(field, sql_type),
        )
        parsed_columns.append(value.alias(name))
        error_reasons.append(
            when((field != _NULL) & col(name).isNull(), f"unreadable_{name}")
        )
    lines = spark.read.text(f"{folder}/{table.name}").select(
        "value", split("value", "\t").alias("fields")
    )
    validated = lines.select("*", *parsed_columns).withColumn(
        "reason", coalesce(*error_reasons)
    )
    return validated.select(
        *table.columns,
        "reason",
        when(col("reason").isNotNull(), col("value")).alias("line"),
    )


def _serialize_field(value: Column, sql_type: str) -> Column:
    if sql_type == "binary":
        return concat(lit(_BYTES_PREFIX), to_hex(value))
    if sql_type == "boolean":
        return left(value.cast("string"), lit(1))
    if sql_type == "timestamp":
        since_epoch = unix_micros(value) * expr("INTERVAL '0.000001' SECOND")
        return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
            "string"
        )
    if sql_type == "string":
        for character, escape in {"\\": r"\\", **_ESCAPES}.items():
            value = replace(value, lit(character), lit(escape))
    return value.cast("string")


def _parse_field(field: Column, sql_type: str) -> Column:
    if sql_type == "binary":
        return unhex(substr(field, lit(len(_BYTES_PREFIX) + 1)))
    if sql_type == "timestamp":
        return concat(field, lit("Z")).try_cast(sql_type)
    if sql_type == "string":
        return array_join(transform(split(field, r"\\\\"), _unescape), "\\")
    return field.try_cast(sql_type)


def _unescape(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(escape), lit(character))
    return text
