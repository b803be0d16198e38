"""Transaction output analysis: value by script class, embedded text and nonstandard script forms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from blocklag.functions.arithmetic import widen_integer
from blocklag.functions.bulletins import join_text_fragments, extract_text_fragments
from blocklag.functions.forms import script_family, script_form
from blocklag.functions.scripts import class_code, classify_script
from blocklag.operators import sightings
from blocklag.operators.keyed import with_column_computed_once


def compute_value_profile(txs: DataFrame, txouts: DataFrame) -> DataFrame:
    """Aggregate outputs, transactions and value by transaction kind, script class and number of digits in the value.

    Outputs are pre-aggregated per transaction before the join. This bounds the rows per txid and turns the
    distinct count of transactions into a plain count.
    """
    val = col("val")
    digits = when(val <= 0, 0).otherwise(F.length(val.cast("string")))
    return (
        txouts.groupBy("txid", col("kind").alias("output_kind"), digits.alias("digits"))
        .agg(
            count("*").alias("outputs"),
            F.sum(widen_integer(val)).alias("total_value"),
            F.max(val).alias("max_value"),
        )
        .join(txs.selectExpr("txid", "kind AS tx_kind"), "txid")
        .groupBy("tx_kind", "output_kind", "digits")
        .agg(
            F.sum("outputs").alias("outputs"),
            count("*").alias("transactions"),
            F.sum("total_value").alias("total_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def extract_bulletins(tx_observations: DataFrame) -> DataFrame:
    """Extract each sighted transaction's embedded `message`, with its `text_outputs` count and `is_bulletin` flag.

    Labels are ignored. If sightings list different outputs, the one with the most text outputs is used.
    """
    fragments = col("pieces")
    decoded = struct(
        size(fragments).alias("text_outputs"),
        join_text_fragments(fragments).alias("message"),
    )
    return (
        with_column_computed_once(
            sightings.identify_deliveries(tx_observations),
            "pieces",
            extract_text_fragments(col("outputs")),
        )
        .select("txid", decoded.alias("reading"))
        .groupBy("txid")
        .agg(F.max("reading").alias("reading"))
        .selectExpr("txid", "reading.message IS NOT NULL AS is_bulletin", "reading.*")
    )


def count_nonstandard_forms(tx_observations: DataFrame) -> DataFrame:
    """Return each distinct nonstandard `script` with its `form`, `family` and count of sighted `outputs`.

    Outputs with a null script have no form or family and are excluded.
    """
    script = col("script")
    distinct_scripts = (
        tx_observations.select(
            "seq", "seen_at", posexplode("outputs.pk_script").alias("vout", "script")
        )
        .filter(
            script.isNotNull() & (classify_script(script) == class_code("nonstandard"))
        )
        .distinct()
        .groupBy("script")
        .agg(count("*").alias("outputs"), F.min("seen_at").alias("first_at"))
    )
    with_form = with_column_computed_once(distinct_scripts, "form", script_form(script))
    return with_form.withColumn("family", script_family(col("form")))


def summarize_script_families(forms: DataFrame) -> DataFrame:
    """Summarize `count_nonstandard_forms` output by family: counts, size range and the shortest script as `example`."""
    length = octet_length("script")
    return forms.groupBy("family").agg(
        count("*").alias("scripts"),
        F.sum("outputs").alias("outputs"),
        F.min(length).alias("min_bytes"),
        F.max(length).alias("max_bytes"),
        F.min("first_at").alias("first_at"),
        min_by("script", struct(length, "script")).alias("example"),
    )
