"""Landing zone I/O. Each table is a file or directory at `<folder>/<table>.parquet` or `<folder>/<table>.json`."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, trim, when
from pyspark.sql.streaming import DataStreamReader

from blocklag.runtime import run_concurrently, materialize
from blocklag.sources.files import SharedPath
from blocklag.sources.schemas import Table

FORMATS = ("parquet", "json")

# Spark's default JSON timestamp format truncates to milliseconds. Bytes are written as base64.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_JSON_READ_OPTIONS = {"columnNameOfCorruptRecord": "unreadable", "timeZone": "UTC"}
# By default Spark silently skips files over a week older than the newest, such as backlog files moved in later.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class Landing:
    """A directory of landed tables. `bytes_per_batch` limits the bytes read per table in each micro-batch."""

    folder: str
    format: str = "parquet"
    bytes_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {self.format!r}")

    @property
    def has_lines(self) -> bool:
        """Whether the format is line-delimited text, in which individual lines can be malformed."""
        return self.format == "json"

    def path(self, table: Table) -> str:
        """Return the path of `table`."""
        return f"{self.folder.rstrip('/')}/{table.name}.{self.format}"

    def has(self, spark: SparkSession, table: Table) -> bool:
        """Return whether `table` exists in the landing zone."""
        return SharedPath(spark, self.path(table)).exists()

    def write(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` to `table`."""
        options = JSON_WRITE_OPTIONS if self.has_lines else {}
        table.conform(rows).write.format(self.format).options(**options).mode(
            "append"
        ).save(self.path(table))

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read `table`, dropping malformed records."""
        return readable(self._load(spark.read, table))

    def load(
        self, spark: SparkSession, tables: Sequence[Table]
    ) -> dict[Table, DataFrame]:
        """Load all rows of each table, with an `unreadable` column holding the raw text of malformed lines.

        JSON is parsed once and materialized as Parquet in shared scratch space, so repeated scans are cheap.
        """
        dfs = [self._load(spark.read, table) for table in tables]
        if self.has_lines:
            dfs = run_concurrently(
                spark, [partial(materialize, df, "parsed") for df in dfs]
            )
        return dict(zip(tables, dfs))

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        """Stream the same rows as `load`, picking up new files regardless of their modification time."""
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return self._load(reader, table)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table: Table
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        if not self.has_lines:
            df = reader.schema(table.ddl).parquet(self.path(table))
            return df.selectExpr("*", "CAST(NULL AS string) AS unreadable")

        # The JSON reader validates only the columns that a query uses; `from_json` validates the whole line.
        lines = reader.text(self.path(table)).filter(trim("value") != "")
        parsed = from_json(
            "value", f"{table.ddl}, unreadable string", _JSON_READ_OPTIONS
        )
        return (
            lines.select("value", inline(array(parsed)))
            .withColumn(
                "unreadable",
                when(col("unreadable").isNotNull() | table.lacks_key(), col("value")),
            )
            .drop("value")
        )


def readable(rows: DataFrame) -> DataFrame:
    """Filter malformed records out of batch or streaming `rows` and drop the `unreadable` column."""
    return rows.filter("unreadable IS NULL").drop("unreadable")


def get_unreadable_lines(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the `source` table and raw `line` of each malformed record that `readable` filters out."""
    lines = (
        df.selectExpr(f"'{table.name}' AS source", "unreadable AS line")
        for table, df in dfs_by_table.items()
    )
    return reduce(DataFrame.union, lines).filter("line IS NOT NULL")


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/<table>.parquet` with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(Landing(folder).path(table))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read each of `tables` with `read_table`."""
    return [read_table(spark, folder, table) for table in tables]
