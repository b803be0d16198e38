"""Decodes raw transaction bytes once into a narrow table of the outputs each transaction spends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blocklag.functions.wire import SPENDS_TYPE
from blocklag.operators import spending
from blocklag.operators.keyed import union_by_name
from blocklag.sources.schemas import Table
from blocklag.sources.store import open_store
from blocklag.sources.tableset import Write, overwrite_tables

SPENDS = Table(
    "spends", {"txid": "binary", "spends": SPENDS_TYPE, "authentic": "boolean"}
)
UNDECODABLE = Table("undecodable_txs", {"txid": "binary"})


def write_spends(txs: DataFrame, location: str) -> DataFrame:
    """Write the `spending.decoded` output, quarantine txids with missing or truncated bytes, and return the rest."""
    spends_write = Write(
        SPENDS, spending.decoded(txs), diverts={UNDECODABLE: col("spends").isNull()}
    )
    return overwrite_tables(location, spends_write).read(SPENDS)


def read_spenders(spark: SparkSession, location: str) -> DataFrame:
    """Read all rows written by `write_spends`, including quarantined ones, in the `spending.decoded` schema."""
    tables = open_store(spark, location)
    return union_by_name(tables.read(SPENDS), tables.read(UNDECODABLE))
