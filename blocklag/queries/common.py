"""Shared constants and helpers for the predefined queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from blocklag.functions.hashes import to_hex
from blocklag.runtime import new_scratch_path
from blocklag.sources.schemas import Table
from blocklag.sources.store import adopt_store
from blocklag.sources.tableset import TableSet

# Default `as_of` timestamps: the end of the recorded history, and the end of the raw inputs that follow it.
HISTORY_END = datetime(2024, 1, 31, tzinfo=timezone.utc)
INPUT_END = datetime(2024, 2, 5, tzinfo=timezone.utc)


def hex_encode_binary_columns(df: DataFrame) -> DataFrame:
    """Encode every binary column as lowercase hex."""
    return df.withColumns(
        {name: to_hex(name) for name, sql_type in df.dtypes if sql_type == "binary"}
    )


def create_working_store(
    spark: SparkSession, data_dir: str, *tables: Table
) -> TableSet:
    """Create a scratch store initialized from the given tables in `data_dir`."""
    return adopt_store(spark, data_dir, new_scratch_path(spark, "store"), tables)
