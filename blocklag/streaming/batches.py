"""Apply each micro-batch to a set of tables exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from blocklag.functions.clock import format_interval
from blocklag.operators.keyed import get_latest_versions, union_by_name
from blocklag.runtime import session_settings
from blocklag.sources.files import SharedPath
from blocklag.sources.landing import Landing, readable
from blocklag.sources.schemas import Table
from blocklag.sources.tableset import ConcurrentCommitError, TableSet

_STREAM_SETTINGS = {
    # Otherwise every query start gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Exact results for arbitrarily late data require state that never expires, so keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_COMMIT_ATTEMPTS = 3
MERGE_FAN_IN = 16


@dataclass(frozen=True)
class TableSink:
    """An idempotent `foreachBatch` sink. `step` receives the tables and a batch, and must commit at most once.

    The batch ID is committed with the data, so a committed batch that Spark replays after a failure is skipped.
    Small folders in the `growing` tables are compacted as they accumulate.
    """

    location: str
    step: Callable[[TableSet, DataFrame], object]
    growing: Sequence[Table]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        writer_id = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        for attempts_left in reversed(range(_COMMIT_ATTEMPTS)):
            tables = TableSet.open(spark, self.location)
            if tables.marks.get(writer_id, -1) >= batch_id:
                # Upstream stateful operators commit their state only if the batch is consumed.
                batch.write.format("noop").mode("append").save()
                return
            try:
                with _enable_adaptive_execution(spark):
                    self.step(self._tidied(tables).marked(writer_id, batch_id), batch)
                return
            except ConcurrentCommitError:
                if not attempts_left:
                    raise

    def _tidied(self, tables: TableSet) -> TableSet:
        compactions = [
            (
                replace(write, rows=get_latest_versions(write.rows, table.key))
                if "version" in table.columns
                else write
            )
            for table in self.growing
            for write in tables.merging(table, MERGE_FAN_IN)
        ]
        return tables.commit(*compactions) if compactions else tables


@contextmanager
def _enable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily restore AQE. Spark disables it for stateful streams, but a step's batch jobs need it for skew."""
    config_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, spark.sparkContext.getConf().get(config_key, "true"))
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that passes the new or updated rows in each micro-batch of `stream` to `sink`."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(sink).trigger(**trigger)
    )
    with session_settings(stream.sparkSession, _STREAM_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()


def read_landing_stream(
    spark: SparkSession, landing: Landing, *tables: Table
) -> DataFrame:
    """Union `tables` into one stream, tagging each row with its `source`, so that they share a checkpoint."""
    for table in tables:
        if not landing.has(spark, table):
            SharedPath(spark, landing.path(table)).make_folder()
    return union_by_name(
        *(
            landing.stream(spark, table).withColumn("source", lit(table.name))
            for table in tables
        )
    )


def select_table_rows(batch: DataFrame, table: Table) -> DataFrame:
    """Select the readable rows of `table` from a `read_landing_stream` stream or one of its micro-batches."""
    return readable(batch.filter(col("source") == table.name)).select(*table.columns)


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Make every trigger run a batch even when there are no new files, without adding any rows."""
    heartbeats = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return union_by_name(stream, heartbeats.filter("value < 0").select())


def with_version(changes: DataFrame, tables: TableSet) -> DataFrame:
    """Add the next commit version to changed rows so that they supersede earlier rows with the same key."""
    return changes.withColumn("version", lit(tables.version + 1))
