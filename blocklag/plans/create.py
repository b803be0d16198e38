"""Creates the store from historical data in Parquet tables or database text dumps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blocklag.operators import audits
from blocklag.runtime import run_concurrently, materialize
from blocklag.sources.dumps import read_dump, write_dump
from blocklag.sources.landing import read_table
from blocklag.sources.schemas import STORE_TABLES, Table, make_quarantine_table
from blocklag.sources.store import open_store, read_stored
from blocklag.sources.tableset import TableSet, Write

REJECTED_LINES = Table(
    "rejected_dump_lines", {"source": "string", "line": "string", "reason": "string"}
)


def create_store(
    spark: SparkSession, location: str, history_dir: str | None = None
) -> TableSet:
    """Create or overwrite the store at `location`, either empty or loaded from the tables in `history_dir`.

    Rows with a null or duplicate key or an unknown kind are quarantined. Rows with orphaned foreign keys
    are still loaded; use `audits.find_orphan_keys` to detect them.
    """
    load_tasks = [
        partial(_load, read_table(spark, history_dir, table), table)
        for table in STORE_TABLES
        if history_dir
    ]
    return TableSet.open(spark, location).emptied().commit(*load_tasks)


def import_dumps(spark: SparkSession, dump_dir: str, location: str) -> TableSet:
    """Create the store from table dumps, like `create_store`. Malformed lines go to `REJECTED_LINES` with a reason."""

    def load_dump(table: Table) -> list[Write]:
        parsed = materialize(read_dump(spark, dump_dir, table), "parsed")
        rejected = parsed.filter("reason IS NOT NULL").withColumn(
            "source", lit(table.name)
        )
        return [
            *_load(table.conform(parsed.filter("reason IS NULL")), table),
            Write(REJECTED_LINES, rejected),
        ]

    return (
        TableSet.open(spark, location)
        .emptied()
        .commit(*(partial(load_dump, table) for table in STORE_TABLES))
    )


def export_dumps(spark: SparkSession, location: str, dump_dir: str) -> None:
    """Export a consistent snapshot of the store's five tables as dumps that a database or `import_dumps` can load."""
    store = open_store(spark, location)
    run_concurrently(
        spark,
        [
            partial(write_dump, read_stored(store, table), dump_dir, table)
            for table in STORE_TABLES
        ],
    )


def _load(rows: DataFrame, table: Table) -> list[Write]:
    """Build the table's writes. Validate narrow columns first so a valid table, the common case, needs no shuffle."""
    if not table.key or audits.satisfies_constraints(rows, table):
        return [Write(table, rows)]
    quarantine_routes = {make_quarantine_table(table): col("reason").isNotNull()}
    return [
        Write(
            table, audits.with_violation_reason(rows, table), diverts=quarantine_routes
        )
    ]
