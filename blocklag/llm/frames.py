"""DataFrame helpers shared by several operators."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from blocklag.operators.keyed import with_column_computed_once
from blocklag.runtime import session_settings

_TEXT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that lowers the Arrow batch size from Spark's default.

    This saves memory, as the JVM and the Python worker each buffer a batch twice.
    """
    return session_settings(spark, _TEXT_BATCH_CONF)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns, replacing columns of the same names."""
    temp_name = temp_column_name()
    df = with_column_computed_once(df, temp_name, struct_col)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def exclusive_running_sum(value_col: str, *order_cols: str) -> Column:
    """Return the running sum of `value_col`, excluding the current row.

    The window is unpartitioned, so use this only on small summaries, such as one row per partition or file.
    """
    preceding_rows = Window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return coalesce(F.sum(value_col).over(preceding_rows), lit(0))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash `columns` to a uniform value in the open interval (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52
