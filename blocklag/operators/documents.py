"""Serialization of reports to and from JSON documents in a `(key, value)` table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    json_array_length,
    json_object_keys,
    lit,
    map_from_entries,
    map_values,
    sort_array,
    struct,
    to_json,
    to_timestamp_ntz,
)

from blocklag.functions.arithmetic import sum_where
from blocklag.functions.clock import to_utc
from blocklag.operators.keyed import union_by_name
from blocklag.rules import STATUSES

AVG_CONF_TIME = "avg_conf_time"
CONF_RATES = "conf_rates"
EVERY_HISTOGRAM = "every_histogram"
LATEST = "latest"

SCHEMAS = {
    AVG_CONF_TIME: "array<struct<kind:string, avg:double, confirmed:bigint>>",
    CONF_RATES: "array<struct<kind:string, forgotten:bigint, mempool:bigint, unseen:bigint, confirmed:bigint>>",
    EVERY_HISTOGRAM: (
        "map<string, struct<kind:string, max:double, leftout:bigint, intail:bigint, rightout:bigint,"
        " histogram_data:array<struct<kind:string, col:int, count:bigint>>>>"
    ),
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def to_documents(
    waits: DataFrame, rates: DataFrame, histograms: DataFrame, as_of: datetime
) -> DataFrame:
    """Serialize the three reports, which have a few rows per kind, to one JSON document each and add the refresh time."""

    def serialize_report(key: str, report: DataFrame, agg_expr: Column) -> DataFrame:
        return report.agg(
            lit(key).alias("key"), to_json(agg_expr, _KEEP_NULLS_OPTIONS).alias("value")
        )

    row_struct = struct("*")
    rows_array = sort_array(collect_list(row_struct))
    rows_by_kind = map_from_entries(
        sort_array(collect_list(struct("kind", row_struct)))
    )
    refreshed_at = lit(f"{to_utc(as_of):%Y-%m-%d %H:%M:%S.%f}")
    return union_by_name(
        serialize_report(AVG_CONF_TIME, waits, rows_array),
        serialize_report(CONF_RATES, rates, rows_array),
        serialize_report(EVERY_HISTOGRAM, histograms, rows_by_kind),
        waits.sparkSession.range(1, numPartitions=1).select(
            lit(LATEST).alias("key"), refreshed_at.alias("value")
        ),
    )


def parse_report_rows(documents: DataFrame, key: str) -> DataFrame:
    """Parse the report published under `key` into rows."""
    parsed = from_json("value", SCHEMAS[key])
    return documents.filter(col("key") == key).select(
        inline(map_values(parsed) if key == EVERY_HISTOGRAM else parsed)
    )


def refresh_time(documents: DataFrame) -> Column:
    """Return the UTC timestamp at which `documents` were computed, as a scalar subquery."""
    return (
        documents.filter(col("key") == LATEST)
        .select(to_timestamp_ntz("value"))
        .scalar()
    )


def merge_status_counts(documents: DataFrame) -> DataFrame:
    """Sum the published status counts per kind, defaulting missing counts to 0."""
    return (
        parse_report_rows(documents, CONF_RATES)
        .groupBy("kind")
        .agg(*(sum_where(name).alias(name) for name in STATUSES))
    )


def build_kind_overview(documents: DataFrame) -> DataFrame:
    """Return the mean wait (`avg`), link count (`links`) and status counts for each kind in the documents."""
    waits = parse_report_rows(documents, AVG_CONF_TIME).withColumnRenamed(
        "confirmed", "links"
    )
    counts = [sum_where(name).alias(name) for name in ("links", *reversed(STATUSES))]
    return (
        union_by_name(waits, parse_report_rows(documents, CONF_RATES))
        .groupBy("kind")
        .agg(F.max("avg").alias("avg"), *counts)
    )


def flatten_published_metrics(documents: DataFrame) -> DataFrame:
    """Unpivot the documents to one row per non-null metric, for comparing or charting refreshes."""

    def unpivot_metrics(key: str, df: DataFrame) -> DataFrame:
        id_columns = [name for name in ("kind", "col") if name in df.columns]
        unpivoted = df.unpivot(id_columns, None, "field", "value").filter(
            "value IS NOT NULL"
        )
        return unpivoted.withColumns(
            {"report": lit(key), "value": col("value").cast("double")}
        )

    histograms = parse_report_rows(documents, EVERY_HISTOGRAM)
    return union_by_name(
        unpivot_metrics(AVG_CONF_TIME, parse_report_rows(documents, AVG_CONF_TIME)),
        unpivot_metrics(CONF_RATES, parse_report_rows(documents, CONF_RATES)),
        unpivot_metrics(EVERY_HISTOGRAM, histograms.drop("histogram_data")),
        unpivot_metrics(EVERY_HISTOGRAM, histograms.select(inline("histogram_data"))),
    ).select("report", "kind", "field", "col", "value")


def look_up_documents(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the raw published value and its entry count for each of `keys`."""
    requested_keys = documents.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(keys))).alias("key")
    )
    entry_count = coalesce(
        json_array_length("value"), array_size(json_object_keys("value"))
    )
    return requested_keys.join(documents, "key", "left").select(
        col("key").alias("report_key"),
        col("value").isNotNull().alias("found"),
        "value",
        entry_count.alias("entries"),
    )
