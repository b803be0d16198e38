"""Dashboard tables, built only from published documents and never from the store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    col,
    desc,
    first,
    row_number,
    substring,
    zeroifnull,
)

from blocklag.functions.display import duration_text, kind_label
from blocklag.operators import documents as docs
from blocklag.operators import weekly
from blocklag.rules import KIND_LABELS, STATUSES


def build_leaderboard(documents: DataFrame) -> DataFrame:
    """Rank kinds with a positive mean wait by descending confirmed count, adding the maximum count for bubble scaling."""
    rank_window = Window.orderBy(desc("confirmed"), asc_nulls_last("kind"))
    return (
        docs.parse_report_rows(documents, docs.AVG_CONF_TIME)
        .filter("avg > 0")
        .select(
            "kind",
            kind_label(col("kind")).alias("label"),
            row_number().over(rank_window).alias("position"),
            "confirmed",
            "avg",
            duration_text(col("avg")).alias("wait_text"),
            first("confirmed").over(rank_window).alias("max_confirmed"),
        )
    )


def build_sections(documents: DataFrame) -> DataFrame:
    """Return each labelled kind with its status total, histogram, axis limits and refresh time."""
    kind_detail = weekly.kind_detail(
        docs.merge_status_counts(documents),
        docs.parse_report_rows(documents, docs.EVERY_HISTOGRAM),
    )
    return kind_detail.select(
        "kind",
        "label",
        sum(map(zeroifnull, STATUSES)).alias("total"),
        "histogram_data",
        array_max("histogram_data.col").alias("max_col"),
        array_max("histogram_data.count").alias("max_count"),
        substring(docs.refresh_time(documents).cast("string"), 12, 5).alias("updated"),
    )


def compute_status_shares(documents: DataFrame) -> DataFrame:
    """Compute the slices and legend for each section's pie chart."""
    return weekly.build_status_table(
        docs.merge_status_counts(documents).filter(col("kind").isin(*KIND_LABELS))
    )


def build_overview(leaderboard: DataFrame, sections: DataFrame) -> DataFrame:
    """Return one row per kind that appears anywhere on the dashboard."""
    return (
        leaderboard.drop("label")
        .join(sections.drop("label"), "kind", "full")
        .select(
            "kind",
            kind_label(col("kind")).alias("label"),
            "position",
            "confirmed",
            "wait_text",
            "total",
            "max_col",
            "max_count",
            sections.agg(F.max("updated")).scalar().alias("updated"),
        )
    )
